-- uses: list_elements
select parent_key as product_key, pos, e ->> 'code' as barcode from list_elements where entity = 'barcodes'
