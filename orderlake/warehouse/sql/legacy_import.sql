with texts as (
    select nullif(nullif(columns(*), 'None'), 'nan') from legacy_lines
), typed as (
    select *,
           try_cast(regexp_extract(columns('^data_.*'), '^[\d-]{10}[T ][\d:]{8}$') as timestamp) as "typed_\0",
           try_cast(regexp_extract(columns('^(valor_|total_|preco_).*'), '^-?\d+(\.\d\d?)?$') as decimal(18, 2))
               as "typed_\0",
           try_cast(regexp_extract(columns('^(qtd_|dias_|quantidade).*'), '^(-?\d+)(\.0)?$', 1) as bigint)
               as "typed_\0"
    from texts
)
select order_guid, * exclude (order_guid) from loaded_lines
union all
select id_sistema, uuid, typed_data_criacao_pedido, typed_data_request, numero_pedido, status_pedido, cpf,
       celular, email_ordem, sku_produto, typed_qtd_parcelas, typed_valor_parcela, typed_valor_total_sku,
       bandeira_cartao, typed_valor_total_pedido, typed_total_desconto, typed_data_transacao_pgto, fii_codigo,
       fii_autorizacao, fii_status, token_requisicao, provedor_pagamento, status_transacao,
       typed_valor_transacao, typed_data_transacao_final, status_transacao_detalhada, brinde, cupom_interno,
       cupom_carrinho, codigo_erp, ov, numero_serie_nf, typed_data_criacao_nf, codigo_rastreio,
       typed_dias_entrega, erp_msg, typed_quantidade, typed_preco_base, shop_code, login, numero_nf,
       nome_comercial, null, null, null, null, null, null, typed_data_criacao_pedido::date
from typed
