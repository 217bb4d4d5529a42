"""Synthetic shop data in which every order and product covers an edge case."""

from orderlake.warehouse.upkeep import LEGACY_NAMES
from tests.shop import (
    ERROR,
    HTML_ERROR_BODY,
    ShopBuilder,
    make_order_entry,
    listed,
    many,
    one,
)

EARLY = "2024-07-01 10:00:00"
LATE = "2024-07-01 14:00:00"


def build_edge_case_shop() -> ShopBuilder:
    shop = ShopBuilder()
    for populate in (
        _add_listings,
        _add_attributes,
        _add_lines,
        _add_payments,
        _add_shipments,
        _add_catalog,
        _add_promotions,
        _warehouse,
        _add_runs,
    ):
        populate(shop)
    for table_name, rows in shop.rows.items():
        if table_name not in ("loaded_lines", "legacy_lines"):
            rows += rows[::3]
    return shop


def _add_listings(shop: ShopBuilder) -> None:
    shop.page(page=None, body="2001")
    same_number_order = listed("01", shop="shop1", email=" Ann@Example.com ")
    shop.page(listed("01", guid="first page"), same_number_order, listed(None), None)
    shop.page(
        listed(
            "01", guid="second page", globalDiscountValuesInternal="[a#12.50#x, b#3#y]"
        ),
        page=2,
    )
    shop.page(listed("01", guid="fetched earlier, landed later"), page=2, at=EARLY)
    shop.page(
        listed(
            "02",
            shop="None",
            totalPrice=12345678.9,
            email="",
            globalDiscountValuesInternal="[abc]",
        ),
        listed("03", totalPrice="R$ 12,50", creationtime="2024-07-01T02:59:59.5"),
        listed("04", creationtime="2024-07-01T03:00:00", VACreationTime="pendente"),
        listed("05", creationtime="2024"),
        listed("06", "2024-06-20"),
        listed("07", "2024-06-17"),
        listed("07", "2024-06-17", "shop1"),
        listed("08", "2024-06-26"),
        listing_id=2,
    )
    shop.page(listed("08", "2024-06-27"), listing_id=2, at=LATE)
    shop.page(listing_id=2, page=None, body="1")
    # Deliberately malformed: a truncated page, and counts that are zero or non-numeric.
    shop.page(listing_id=3, body=many(listed("cut"), listed("off"))[:-20])
    shop.page(listing_id=3, page=None, body="1000")
    shop.page(listing_id=4, page=None, body="0")
    shop.page(listing_id=5, page=None, body="12\n")


def _add_attributes(shop: ShopBuilder) -> None:
    shop.answer("01|null", LATE, status=one(code="PAID"))
    shop.answer("01|null", EARLY, status=one(code="NEW"))
    shop.answer("01|null", status=HTML_ERROR_BODY)
    shop.answer("01|null", status=one(code="NEW"))
    shop.answer("01|shop1", EARLY, status=one(code="NEW"))
    shop.answer("01|shop1", status=ERROR)
    shop.answer(
        "02|null",
        status=one(code=None),
        vendor=one(uid="seller"),
        deliveryInfo=one(deliveryTimeInDays="n/d"),
    )
    shop.answer("06|null", status=one(code="NEW") + " and trailing text")
    shop.answer("07|null", status=one(code="COMPLETED"))
    shop.answer("never listed|null", status=one(code="NEW"), user=None)

    shop.answer("01|null", user=one(uid="u1", name="Zoë", VACPF="123", VAMobile=None))
    shop.answer(
        "01|null",
        paymentInfo=one(
            code="p", VAInstallment="2.5", VAInstallmentValue=5, VACardType=None
        ),
    )
    shop.answer(
        "01|null",
        appliedCouponCodes=many({"value": "A"}, {"value": "B"}, {"value": "C"}),
    )
    shop.answer("01|shop1", appliedCouponCodes=many({"value": "A"}))
    shop.answer("02|null", appliedCouponCodes=many())
    shop.answer("03|null", appliedCouponCodes=many({"value": "A"}, {"value": None}))
    shop.answer("04|null", appliedCouponCodes=many({"value": "X|Y"}))
    shop.answer(
        "01|null",
        discounts=many({"code": "d", "value": 1.5}, {"code": "d", "value": "1.234"}),
    )

    shop.answer(
        "01|null",
        deliveryAddress=one(id="home", integrationKey="home|1", town="Exampleton"),
    )
    shop.answer("01|shop1", deliveryAddress=one(id="nowhere"))
    shop.answer("02|null", deliveryAddress=one(id=None))
    shop.link("home", region=one(isocodeShort="QA", integrationKey="XA|QA"))
    shop.link("nowhere", region=one(isocodeShort=None))
    shop.link(
        "na",
        region=one(isocodeShort="TRAP"),
        paymentEntries=many({"transactionStatus": "TRAP"}),
    )
    shop.link("na", consignmentStatus=HTML_ERROR_BODY)
    localized_names = many(
        {"language": "pt", "name": "São Exemplo"}, {"language": "pt"}
    )
    shop.answer(
        "XA|QA",
        table="lookup_responses",
        country=one(isocode="XA"),
        regionNames=localized_names,
        categoryNames=localized_names,
    )


def _add_lines(shop: ShopBuilder) -> None:
    lines = (
        make_order_entry("01|null", "A", giveAway=False),
        make_order_entry(
            "01|null",
            "A",
            quantity=2,
            giveAway=True,
            discountValuesInternal="[x#1.5#y]",
        ),
        make_order_entry("01|null", "A", giveAway=None),
    )
    shop.answer("01|null", entries=many(*lines))
    shop.answer(
        "01|null", EARLY, entries=many(make_order_entry("01|null", "superseded"))
    )
    shop.answer(
        "01|shop1", entries=many(make_order_entry("01|shop1", "B", totalPrice=""))
    )
    shop.answer("02|null", entries=many())
    shop.answer("03|null", entries=many(make_order_entry("03", "key without shop")))
    shop.answer("07|null", entries=many(make_order_entry("07|null", "A")))
    shop.answer("07|shop1", entries=many(make_order_entry("07|shop1", "A")))
    phone = one(code="A", commercialName="Phone", integrationKey="Online|demoCatalog|A")
    shop.link("Online|demoCatalog|01|null|A", product=phone)
    shop.link(
        "Online|demoCatalog|01|shop1|B",
        product=one(code="not B", commercialName="Other"),
    )
    shop.link(
        "Online|demoCatalog|03|key without shop",
        product=one(code=None, commercialName="Other"),
    )


def _add_payments(shop: ShopBuilder) -> None:
    def make_transaction(
        code: str | None, time: str | None, status: str = "APPROVED"
    ) -> dict:
        return {
            "code": code,
            "VAPaymentTransactionTime": time and f"2024-07-01T{time}",
            "VANormalizedFIStatus": status,
        }

    def make_payment_entry(time: str, status: str) -> dict:
        return {
            "VAPTTime": f"2024-07-01T{time}",
            "transactionStatus": status,
            "amount": 10,
        }

    tied_transactions = (
        make_transaction("t2", "11:00:00"),
        make_transaction("t1", "10:00:00.5", "DECLINED"),
        make_transaction("t3", "11:00:00"),
    )
    shop.answer("01|null", paymentTransactions=many(*tied_transactions))
    shop.answer(
        "01|shop1",
        paymentTransactions=many(
            make_transaction(None, None), make_transaction("t4", "soon")
        ),
    )
    shop.link(
        "t2",
        paymentEntries=many(
            make_payment_entry("11:05:00", "ACCEPTED"),
            make_payment_entry("11:01:00", "PENDING"),
        ),
    )
    shop.link("t3", paymentEntries=HTML_ERROR_BODY)
    shop.link(
        "t4",
        paymentEntries=many(
            make_payment_entry("11:05:00", "ACCEPTED"),
            make_payment_entry("11:05:00", "REJECTED"),
        ),
    )


def _add_shipments(shop: ShopBuilder) -> None:
    tracked_consignment = {
        "code": "a",
        "trackingID": "T1",
        "erpErrorMessage": "solved",
        "invoiceNumber": "7",
    }
    failed_consignment = {"code": "b", "erpErrorMessage": "no price;\nitem|10"}
    shop.answer("01|null", consignments=many(tracked_consignment, failed_consignment))
    shop.answer(
        "01|shop1",
        consignments=many(
            tracked_consignment,
            tracked_consignment | {"shippingDate": "2024-07-01T12:00:00"},
        ),
    )
    shop.link("a", consignmentStatus=one(code="DELIVERED"))


def _add_catalog(shop: ShopBuilder) -> None:
    def make_feature(name: str, value: str | None) -> dict:
        return {"qualifier": f"demo/1.0/{name}", "value": value}

    shop.product(
        "A",
        features=many(
            make_feature("phoneClassificacao.marca", "X"),
            make_feature("phoneClassificacao.ean", "first"),
            make_feature("phoneClassificacao.codigofabricante", None),
            make_feature("caseClassificacao.marca", "Z"),
            make_feature("phoneClassificacao.marca", "Y"),
            make_feature("phoneClassificacao.ean", "second"),
            {"qualifier": "malformed.1.modelo", "value": "ignored"},
            {"value": "ignored"},
        ),
        supercategories=many(
            {"name": "Phones"}, {"name": None}, *[{"name": "More"}] * 6
        ),
        prices=many(
            {"price": "8", "priority": "9"},
            {"price": "7", "priority": 10, "endTime": "2024-06-01T08:00:00"},
            {"price": None, "priority": 10},
            {"price": "1"},
        ),
        barcodes=many({"code": "001"}, {"code": "001"}, {"code": None}),
        classificationClasses=many({"name": None}),
        catalogVersion=one(version="Online", integrationKey="v1"),
        approvalStatus=one(code=None),
    )
    shop.product(
        "B",
        classificationClasses=many(),
        features=ERROR,
        approvalStatus=HTML_ERROR_BODY,
        prices=many({}, {"price": 2}),
    )
    shop.product("C", "Staged", videoList=many({"code": "v"}))
    shop.product("D", "online")
    shop.add(
        "product_records",
        integration_key="Online|otherCatalog|A",
        product_code="A",
        fetched_at=EARLY,
    )
    shop.answer("v1", table="lookup_responses", catalog=one(id="demoCatalog"))
    shop.add(
        "stock_levels",
        integration_key="A|W1",
        product_code="A",
        available=2,
        over_selling=1,
        reserved=5,
    )
    shop.add(
        "stock_levels",
        integration_key="A|W1",
        product_code="A",
        available=99,
        fetched_at=EARLY,
    )
    shop.add(
        "stock_levels",
        integration_key="B",
        product_code="B",
        available=2,
        creation_time="pendente",
    )


def _add_promotions(shop: ShopBuilder) -> None:
    rules = {
        "digits": ('{"coupons":{"value":["SAVE10NOW"]}}', '{"value":12.5}'),
        "underscore": (
            '{"value":["PROMO"]},{"coupons":{"value":["NEW_USER"]}}',
            '{"value":{"BRL":200}}',
        ),
        "letters": (
            '{"coupons":{"value":["PROMO","LATER1"]}}',
            '{"value":{"USD":5}},{"value":-3}',
        ),
        "accents": (
            '{"coupons":{"value":["VERÃO25"]}}',
            '{"value":{"BRL":200}},{"value":5}',
        ),
        "product": (
            '{"value":["X1::other","P_7::demoCatalog"]},{"coupons":{"value":["A1"]}}',
            None,
        ),
        "spaced": ('{"coupons": {"value": ["A1"]}}', '{"value": 5}'),
        "blank": (None, ""),
    }
    for code, (conditions, actions) in rules.items():
        shop.add(
            "promotion_rules", rule_code=code, conditions=conditions, actions=actions
        )


def _warehouse(shop: ShopBuilder) -> None:
    paid_fields = {
        "payment_status": "ACCEPTED",
        "order_total": "10.00",
        "vendor_login": "ann",
        "tax_id_hash": "t",
    }
    shop.line(
        "01",
        shop_code="None",
        internal_coupon="SAVE10",
        cart_coupon="SAVE10",
        **paid_fields,
    )
    shop.line(
        "01",
        shop_code=None,
        loaded_at="2024-07-01 08:30:00",
        sku="only in an older load",
    )
    shop.line(
        "99",
        **paid_fields | {"vendor_login": "bob", "created_at": "2024-06-30 08:00:00"},
    )
    shop.line("04", "2024-06-30", order_status=None)
    shop.line("05", None, sku=None, quantity=None)
    shop.line("05", None, sku=None, quantity=None)
    shop.line("06", "2024-06-20", line_total="-3.50", base_price="9.00")
    shop.line("07", "2024-06-01", base_price="9.00")
    shop.line("07", "2024-06-01", shop_code="shop1", created_at=None)
    shop.line(
        "gone",
        "2024-06-16",
        commercial_name=' "quoted",\n|ü ',
        cart_coupon="",
        payment_status="na",
    )
    # This timestamp falls in a DST gap in the test session's time zone.
    shop.line(
        "spring",
        "2024-03-10",
        created_at="2024-03-10 02:30:00.75",
        order_total="10000000.5",
        tax_id_hash="",
    )
    shop.line("deleted", "2024-06-12")

    raw_values = [
        "None",
        "nan",
        "na",
        "",
        "2.0",
        "-1.5",
        "1e3",
        " 1",
        "2024-01-05 10:00:00",
        "2024-02-30T10:00:00",
    ]
    for index, value in enumerate(raw_values):
        shop.add(
            "legacy_lines",
            **dict.fromkeys(LEGACY_NAMES, value) | {"uuid": f"legacy{index}"},
        )


def _add_runs(shop: ShopBuilder) -> None:
    for time in (
        "06-29 23:50:00",
        "07-01 00:10:00",
        "07-01 00:25:00",
        "07-01 00:40:01",
        "07-01 17:45:00",
    ):
        shop.run(f"2024-{time}")
    shop.run("2024-07-01 17:59:00", "D-15", failed=True, records=0, execution_time=901)
    shop.run("2024-07-01 17:59:00", "realtime", records=0)
