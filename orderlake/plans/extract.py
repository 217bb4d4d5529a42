"""Extract data from the shop's API into a landing folder.

Extraction runs in stages. Each stage is a DataFrame of requests derived from the previous stage's responses:
counts determine the pages, pages list the orders, and the orders' entities provide the keys of linked entities.
Keys are deduplicated, so a key shared by many orders is requested once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from orderlake.functions.times import SHOP_TIMEZONE, DayRange, time_literal, to_utc
from orderlake.functions.values import ONLINE_VERSION, segment
from orderlake.operators.groups import get_latest_records
from orderlake.orders.dossier import (
    REQUIRED_ENTITIES,
    count_valid_responses,
    extract_order_links,
    find_missing_entities,
    find_missing_links,
)
from orderlake.orders.headers import (
    get_latest_headers,
    listed_orders,
    extract_order_occurrences,
)
from orderlake.sinks.scratch import Scratch
from orderlake.sources import entities, tables
from orderlake.sources.bodies import ANY_PAYLOAD, decode_bodies, outcome, payload
from orderlake.sources.fetch import Fetcher
from orderlake.sources.listings import (
    PAGE_SIZE,
    parse_reported_count,
    build_expected_pages,
    explode_page_elements,
    summarize_pages,
)
from orderlake.sources.responses import (
    FETCH_ORDER,
    current_records,
    matches_entities,
    scan_children,
    scan_entities,
    flatten_entities,
)
from orderlake.sources.routes import ROUTES, entity_path, listing_path
from orderlake.sources.tables import SourceTable

ORDER_ENTITIES = (*REQUIRED_ENTITIES, entities.DISCOUNTS)
PRODUCT_ENTITIES = (
    entities.CATALOG_VERSION,
    entities.APPROVAL_STATUS,
    entities.CATEGORIES,
    entities.BARCODES,
    entities.VIDEOS,
    entities.PRICES,
)
ONLINE_PRODUCT_ENTITIES = (entities.CLASSES, entities.FEATURES)

# (entity, landing table, required non-null columns) for each collection.
COLLECTIONS = (
    (
        entities.LISTED_PRODUCT,
        tables.PRODUCT_RECORDS,
        ["integration_key", "product_code"],
    ),
    (
        entities.LISTED_STOCK_LEVEL,
        tables.STOCK_LEVELS,
        ["integration_key", "product_code"],
    ),
    (entities.LISTED_PROMOTION_RULE, tables.PROMOTION_RULES, ["rule_code"]),
)

# Sentinel page number for orders fetched by key. Real listings never use it.
KEY_LOOKUP_PAGE = 0

# Maximum number of listings whose metadata is broadcast when joined to their records (about 10 MB).
BROADCAST_LISTINGS = 100_000

_LISTING_COLUMNS = ["entity", "listing_id", "window_start", "window_end"]


class IncompleteListingError(RuntimeError):
    """Raised when the API fails to return a listing's count or one of its pages."""


def build_daily_windows(
    spark: SparkSession, days: DayRange, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return one listing window per business day, in UTC, with an exclusive end."""
    return spark.range(len(days.days()), numPartitions=1).select(
        _day_start_utc(days, col("id"), zone).alias("window_start"),
        _day_start_utc(days, col("id") + 1, zone).alias("window_end"),
    )


def build_partial_day_window(
    spark: SparkSession, clock: datetime, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return the window from the start of the business day to ``clock``, so new orders cannot shift the pagination."""
    today = build_daily_windows(spark, DayRange.single(clock.date()), zone)
    return today.withColumn("window_end", to_utc(time_literal(clock), zone))


def _day_start_utc(days: DayRange, offset: Column, zone: str) -> Column:
    """Return the UTC start time of the day ``offset`` days into the range."""
    return to_utc(
        date_add(lit(days.first), offset.cast("int")).cast("timestamp_ntz"), zone
    )


@dataclass(frozen=True)
class Extraction:
    """Extraction jobs that append to the tables in a landing ``folder``. Reruns only add newer responses.

    Each top-level job returns *request metrics*: ``requests``, ``attempts`` and ``unanswered`` per entity. A job
    has failed if any request is unanswered, which includes counts and pages that returned an error or were incomplete.
    """

    spark: SparkSession
    folder: str
    fetcher: Fetcher
    routes: Mapping[str, str] = field(default_factory=ROUTES.copy)
    page_size: int = PAGE_SIZE

    def orders(
        self, windows: DataFrame, known_orders: DataFrame | None = None
    ) -> DataFrame:
        """Ingest the orders created in each window, with all their entities.

        Orders in ``known_orders`` are listed but their entities are not fetched, which keeps frequent polling cheap.
        """
        with Scratch(self.spark) as scratch:
            listed = self._list(
                windows.withColumn("entity", lit("orders")), scratch, whole_pages=True
            )
            order_keys = listed_orders(_explode_responses(listed))
            if known_orders is not None:
                order_keys = order_keys.join(known_orders, "order_key", "left_anti")
            _, *entity_responses = self._land_entities(order_keys, scratch)
            # Write the pages last so that a load never sees an order before its responses.
            tables.ORDER_PAGES.append(_explode_responses(listed), self.folder)
            return self._tally(listed, *entity_responses)

    def unknown_orders(
        self, windows: DataFrame, known_orders: DataFrame, output_scratch: Scratch
    ) -> DataFrame:
        """Ingest like ``orders``, and return each new ``order_key`` with whether all its requests were ``served``.

        Intended for callers that load the orders immediately. If a listing is incomplete, this raises
        ``IncompleteListingError`` and writes nothing to the landing folder.
        """
        with Scratch(self.spark) as scratch:
            listed = self._list(
                windows.withColumn("entity", lit("orders")), scratch, whole_pages=True
            )
            if (
                failed := listed.filter(~col("answered"))
                .select("path", "attempts")
                .first()
            ):
                raise IncompleteListingError(
                    f"The API gave no answer to {failed.path} in {failed.attempts} attempts"
                )
            order_keys = listed_orders(_explode_responses(listed)).join(
                known_orders, "order_key", "left_anti"
            )
            required_links, responses, links, _ = self._land_entities(
                order_keys, scratch
            )
            tables.ORDER_PAGES.append(_explode_responses(listed), self.folder)

            order_requests = responses.select(
                col("parent_key").alias("order_key"), "served"
            )
            failed_links = required_links.join(
                links.filter(~col("served")), ["entity", "parent_key"]
            )
            requests = order_requests.union(failed_links.select(order_requests.columns))
            return output_scratch.keep(
                requests.groupBy("order_key").agg(bool_and("served").alias("served"))
            )

    def repeat(self, requests: DataFrame, output_scratch: Scratch) -> DataFrame:
        """Resend distinct order or link requests (``entity``, ``parent_key``) and return the result of each.

        Responses that the API served are appended alongside the earlier ones.
        """
        responses = self._fetch(requests, output_scratch)
        is_order_entity = matches_entities(*ORDER_ENTITIES)
        tables.LINK_RESPONSES.append(
            responses.filter(col("served") & ~is_order_entity), self.folder
        )
        tables.ORDER_RESPONSES.append(
            responses.filter(col("served") & is_order_entity), self.folder
        )
        return responses

    def by_key(
        self, order_keys: DataFrame, skus: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Ingest the given orders with all their entities, and the online products for the given SKUs.

        Returns the request metrics and a report of what was found for each ``request_key``, whose ``kind`` is
        order or sku. Keys not found in the API have a null ``record_key``.
        """
        with Scratch(self.spark) as scratch:
            fetched = self._fetch(
                _build_entity_requests(order_keys, ["order"]).union(
                    _build_entity_requests(skus, ["sku"])
                ),
                scratch,
            )
            pages = _orders_to_pages(fetched.filter(col("entity") == "order"))
            orders = scratch.keep(
                extract_order_occurrences(pages, ["order_guid", "order_total"])
            )
            required_links, responses, links, lookups = self._land_entities(
                orders.select("order_key"), scratch
            )
            products = _select_online_products(fetched.filter(col("entity") == "sku"))
            tables.ORDER_PAGES.append(pages, self.folder)
            tables.PRODUCT_RECORDS.append(products, self.folder)

            statuses = current_records(responses, "order_key", entities.STATUS)
            found = (
                flatten_entities(
                    orders.join(statuses, "order_key", "left"), entities.STATUS
                )
                .join(
                    count_valid_responses(responses, required_links, links), "order_key"
                )
                .withColumnRenamed("order_key", "record_key")
                .unionByName(
                    products.withColumnRenamed("integration_key", "record_key"),
                    allowMissingColumns=True,
                )
            )
            keys = fetched.select(
                col("entity").alias("kind"),
                col("parent_key").alias("request_key"),
                "response_id",
            )
            detail_cols = [
                "product_name",
                "commercial_name",
                "order_guid",
                "order_total",
                "order_status",
                "answers",
            ]
            report = keys.join(found, "response_id", "left").select(
                "kind", "request_key", "record_key", *detail_cols
            )
            return self._tally(fetched, responses, links, lookups), Scratch(
                self.spark
            ).keep(report)

    def repair_listings(
        self, days: DayRange | None = None, zone: str = SHOP_TIMEZONE
    ) -> tuple[DataFrame, DataFrame]:
        """Refetch missing, failed or incomplete counts and pages of order listings, optionally limited to ``days``.

        Returns the request metrics and a report with one row per count or page: its ``state`` (``intact``,
        ``mended`` or ``lost``), its valid ``response_id``, the number of ``new_responses``, and the number of
        ``recovered_orders`` that no page had listed before. Use ``refetch`` to fetch those orders' entities.
        """
        existing_pages = self._landed(tables.ORDER_PAGES)
        with Scratch(self.spark) as scratch:
            repair_results = self._repair(existing_pages, days, zone, scratch)
            report = Scratch(self.spark).keep(
                _build_repair_report(repair_results, listed_orders(existing_pages))
            )
            return self._tally(repair_results.filter(~col("intact"))), report

    def refetch(self, days: DayRange, zone: str = SHOP_TIMEZONE) -> DataFrame:
        """Repair the listings for ``days``, then refetch only the missing and corrupt responses for their orders."""
        with Scratch(self.spark) as scratch:
            repair_results = self._repair(
                self._landed(tables.ORDER_PAGES), days, zone, scratch
            )
            headers = get_latest_headers(
                self._landed(tables.ORDER_PAGES), ["business_date"], zone
            )
            orders = scratch.keep(headers.filter(days.contains()))
            missing = find_missing_entities(
                orders, self._landed(tables.ORDER_RESPONSES)
            )
            responses = self._fetch(
                missing.select("entity", col("order_key").alias("parent_key")), scratch
            )
            tables.ORDER_RESPONSES.append(responses, self.folder)
            missing = find_missing_links(
                orders,
                self._landed(tables.ORDER_RESPONSES),
                self._landed(tables.LINK_RESPONSES),
            )
            links = self._fetch(missing.select("entity", "parent_key"), scratch)
            tables.LINK_RESPONSES.append(links, self.folder)
            return self._tally(repair_results.filter(~col("intact")), responses, links)

    def collections(
        self, output_scratch: Scratch, listings: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Ingest the collections in the ``entity`` column of ``listings``, by default products, stock and promotions.

        Returns the request metrics and every listed record, flagged with whether its listing is ``complete``. If a
        listing is incomplete, e.g. because records shifted between pages, its count request is reported as unanswered.
        """
        if listings is None:
            entity_names = lit([entity.name for entity, *_ in COLLECTIONS])
            listings = self.spark.range(1, numPartitions=1).select(
                explode(entity_names).alias("entity")
            )
        unbounded = lit(None).cast("timestamp_ntz")
        listings = listings.withColumns(
            {"window_start": unbounded, "window_end": unbounded}
        )
        with Scratch(self.spark) as scratch:
            listed = self._list(listings, scratch, whole_pages=False)
            # One listing may hold most of the records, so broadcast where possible to avoid a skewed shuffle.
            join_hint = (
                "broadcast"
                if listed.filter(col("page").isNull()).count() <= BROADCAST_LISTINGS
                else "merge"
            )
            records = scratch.keep(
                _extract_collection_records(listed, self.page_size, join_hint)
            )
            # Write only records with non-null keys. All records in a listing get the fetch time of its count.
            for entity, table, required_cols in COLLECTIONS:
                valid_records = records.filter(matches_entities(entity)).dropna(
                    subset=required_cols
                )
                table.append(
                    valid_records.withColumn("fetched_at", col("counted_at")),
                    self.folder,
                )

            flagged_records = output_scratch.keep(
                _with_completeness(records, listed, join_hint)
            )
            completeness = flagged_records.select(
                "entity", "listing_id", "complete"
            ).distinct()
            is_answered = when(col("page").isNull(), col("complete")).otherwise(
                col("answered")
            )
            request_results = listed.join(
                completeness, ["entity", "listing_id"]
            ).withColumn("answered", is_answered)
            return self._tally(request_results), flagged_records

    def catalog(self) -> DataFrame:
        """Ingest all ``collections``, then the entities of every product."""
        with Scratch(self.spark) as scratch:
            listing_metrics, records = self.collections(scratch)
            keys = records.filter(col("entity") == "products").select("record_key")
            return listing_metrics.union(
                self._tally(self._land_dimensions(keys, keys.limit(0), scratch))
            )

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Ingest the entities of all landed products, their catalog and category lookups, and all region lookups.

        Returns the request metrics and a report with each request's ``outcome`` (``lost`` if unanswered), the
        number of responses ``received``, and the number of ``records`` and ``body`` of the accepted response.
        """
        products = self._landed(tables.PRODUCT_RECORDS).select("integration_key")
        regions = scan_entities(
            self._landed(tables.LINK_RESPONSES),
            "address_id",
            entities.REGION.only("region_key"),
        )
        with Scratch(self.spark) as scratch:
            responses = self._land_dimensions(
                products, regions.select("region_key"), scratch
            )
            return self._tally(responses), Scratch(self.spark).keep(
                _build_response_report(responses)
            )

    def _land_dimensions(
        self, product_keys: DataFrame, region_keys: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Ingest product entities and lookups.

        Only answered requests are written, so a failed request never supersedes the last valid response.
        """
        online_keys = product_keys.filter(segment(product_keys[0], 0) == ONLINE_VERSION)
        requests = _build_entity_requests(
            product_keys, [entity.name for entity in PRODUCT_ENTITIES]
        ).union(
            _build_entity_requests(
                online_keys, [entity.name for entity in ONLINE_PRODUCT_ENTITIES]
            )
        )
        responses = self._fetch(requests, scratch)
        versions = scan_entities(
            responses, "product_key", entities.CATALOG_VERSION
        ).select("version_key")
        categories = scan_children(
            responses, "product_key", entities.CATEGORIES
        ).select("category_key")
        requests = _build_entity_requests(versions, ["catalog"]).union(
            _build_entity_requests(categories, ["categoryNames"])
        )
        lookups = self._fetch(
            requests.union(
                _build_entity_requests(region_keys, ["country", "regionNames"])
            ),
            scratch,
        )
        tables.LOOKUP_RESPONSES.append(lookups.filter(col("answered")), self.folder)
        tables.CATALOG_RESPONSES.append(responses.filter(col("answered")), self.folder)
        return responses.union(lookups)

    def _landed(self, table: SourceTable) -> DataFrame:
        return table.read(self.spark, self.folder)

    def _land_entities(
        self, order_keys: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, ...]:
        """Ingest the orders' own entities, their linked entities and their region lookups.

        Returns the output of ``extract_order_links``, materialized so that it is decoded only once, followed by
        the responses of the three stages.
        """
        responses = self._fetch(
            _build_entity_requests(
                order_keys, [entity.name for entity in ORDER_ENTITIES]
            ),
            scratch,
        )
        required_links = scratch.keep(extract_order_links(responses))
        links = self._fetch(required_links.drop("order_key").distinct(), scratch)
        regions = scan_entities(
            links, "address_id", entities.REGION.only("region_key")
        ).select("region_key")
        lookups = self._fetch(
            _build_entity_requests(regions, ["country", "regionNames"]), scratch
        )
        tables.LOOKUP_RESPONSES.append(lookups, self.folder)
        tables.LINK_RESPONSES.append(links, self.folder)
        tables.ORDER_RESPONSES.append(responses, self.folder)
        return required_links, responses, links, lookups

    def _list(
        self, listings: DataFrame, scratch: Scratch, whole_pages: bool
    ) -> DataFrame:
        """Fetch each listing's count, then its pages. ``listing_id`` defaults to the count's ``response_id``."""
        counts = self._fetch(_build_count_requests(listings), scratch)
        if "listing_id" not in listings.columns:
            counts = counts.withColumn("listing_id", col("response_id"))
        pages = self._pages_of(counts)
        if not whole_pages:
            pages = pages.withColumn("expected_size", lit(None).cast("bigint"))
        return counts.unionByName(self._fetch(pages, scratch), allowMissingColumns=True)

    def _pages_of(self, counts: DataFrame) -> DataFrame:
        reported_counts = counts.filter(col("answered")).select(
            *_LISTING_COLUMNS, parse_reported_count().alias("announced")
        )
        return build_expected_pages(reported_counts, self.page_size)

    def _repair(
        self,
        existing_pages: DataFrame,
        days: DayRange | None,
        zone: str,
        scratch: Scratch,
    ) -> DataFrame:
        """Validate each count, then its expected pages. Refetch those not ``intact`` and append the responses."""
        pages = existing_pages.filter(~col("page").eqNullSafe(KEY_LOOKUP_PAGE))
        if days:
            start = _day_start_utc(days, lit(0), zone)
            end = _day_start_utc(days, lit(len(days.days())), zone)
            pages = pages.filter(
                (col("window_end") > start) & (col("window_start") < end)
            )
        latest_counts = get_latest_records(
            pages.filter(col("page").isNull()),
            ["listing_id"],
            FETCH_ORDER,
            ["response_id", "body"],
        )
        listings = (
            pages.groupBy("listing_id")
            .agg(
                F.min("window_start").alias("window_start"),
                F.max("window_end").alias("window_end"),
            )
            .join(latest_counts, "listing_id", "left")
            .withColumns(
                {"entity": lit("orders"), "intact": parse_reported_count().isNotNull()}
            )
        )
        counts = self._mend(_build_count_requests(listings), scratch)
        expected_pages = (
            self._pages_of(counts)
            .join(summarize_pages(pages), ["listing_id", "page"], "left")
            .withColumn("intact", col("listed").eqNullSafe(col("expected_size")))
        )
        repair_results = counts.unionByName(
            self._mend(expected_pages, scratch), allowMissingColumns=True
        )
        tables.ORDER_PAGES.append(
            _explode_responses(repair_results.filter(col("replies") > 0)), self.folder
        )
        return repair_results

    def _mend(self, requests: DataFrame, scratch: Scratch) -> DataFrame:
        """Keep the ``intact`` counts or pages and refetch the rest."""
        requests = scratch.keep(requests)
        intact = requests.filter(col("intact")).withColumns(
            {"answered": lit(True), "replies": lit(0)}
        )
        to_refetch = requests.filter(~col("intact")).select(
            *_LISTING_COLUMNS, "page", "expected_size", "intact"
        )
        return intact.unionByName(
            self._fetch(to_refetch, scratch), allowMissingColumns=True
        )

    def _fetch(self, requests: DataFrame, scratch: Scratch) -> DataFrame:
        if "page" in requests.columns:
            path = listing_path(self.routes, self.page_size)
        else:
            # Entity requests are decoded from earlier responses. Materialize them so the fetcher can scan them cheaply.
            requests = scratch.keep(requests)
            path = entity_path(self.routes)
        return scratch.keep(self.fetcher.fetch(requests.withColumn("path", path)))

    def _tally(self, *stages: DataFrame) -> DataFrame:
        responses = reduce(
            DataFrame.unionByName,
            [stage.select("entity", "attempts", "answered") for stage in stages],
        )
        metrics = responses.groupBy("entity").agg(
            count("*").alias("requests"),
            F.sum("attempts").alias("attempts"),
            count_if(~col("answered")).alias("unanswered"),
        )
        return Scratch(self.spark).keep(metrics)


def _build_entity_requests(keys: DataFrame, entity_names: Sequence[str]) -> DataFrame:
    """Build one request per entity and distinct non-null value in the single-column DataFrame ``keys``."""
    parent_keys = (
        keys.toDF("parent_key").filter(col("parent_key").isNotNull()).distinct()
    )
    return parent_keys.select(
        explode(lit(list(entity_names))).alias("entity"), "parent_key"
    )


def _build_count_requests(listings: DataFrame) -> DataFrame:
    """Build each listing's count request, represented as a page request with a null page number and size."""
    return listings.withColumns(
        {"page": lit(None).cast("int"), "expected_size": lit(None).cast("bigint")}
    )


def _explode_responses(listed: DataFrame) -> DataFrame:
    responses = array_append("earlier", struct("response_id", "fetched_at", "body"))
    return listed.select(*_LISTING_COLUMNS, "page", inline(responses))


def _orders_to_pages(orders: DataFrame) -> DataFrame:
    """Wrap each order found by key in a single-record listing page."""
    record = to_json(try_variant_get(try_parse_json("body"), "$.d", "variant"))
    found_orders = orders.withColumn("record", record).filter(
        col("record").startswith("{")
    )
    return found_orders.select(
        "response_id",
        col("response_id").alias("listing_id"),
        col("fetched_at").alias("window_start"),
        col("fetched_at").alias("window_end"),
        lit(KEY_LOOKUP_PAGE).alias("page"),
        "fetched_at",
        concat(lit('{"d":{"results":['), "record", lit("]}}")).alias("body"),
    )


def _select_online_products(responses: DataFrame) -> DataFrame:
    return (
        scan_children(
            responses.withColumn("entity", lit("products")),
            "parent_key",
            entities.LISTED_PRODUCT,
        )
        .filter(
            (segment("integration_key", 0) == ONLINE_VERSION)
            & col("product_code").isNotNull()
        )
        .join(responses.select("parent_key", *FETCH_ORDER), "parent_key")
        .withColumn("record_id", xxhash64("response_id", "pos"))
    )


def _build_response_report(responses: DataFrame) -> DataFrame:
    body = when(col("answered"), col("body"))
    received = col("replies").cast("bigint")
    bodies = responses.select(
        "entity",
        "parent_key",
        received.alias("received"),
        body.alias("sent"),
        body.alias("body"),
    )
    record_count = when(
        outcome() == "ok", coalesce(array_size(payload()["results"]), lit(1))
    ).otherwise(0)
    decoded = decode_bodies(
        bodies,
        {"body": ANY_PAYLOAD},
        outcome=when(col("sent").isNull(), "lost").otherwise(outcome()),
        records=record_count.cast("bigint"),
    )
    return decoded.select(
        "entity",
        "parent_key",
        "outcome",
        "received",
        "records",
        col("sent").alias("body"),
    )


def _build_repair_report(
    repair_results: DataFrame, known_orders: DataFrame
) -> DataFrame:
    is_intact = col("intact")
    is_answered = col("answered")
    recovered_counts = (
        extract_order_occurrences(repair_results.filter(is_answered & ~is_intact), ())
        .join(known_orders, "order_key", "left_anti")
        .groupBy("response_id")
        .agg(count_distinct("order_key").alias("recovered_orders"))
    )
    return repair_results.join(recovered_counts, "response_id", "left").select(
        "listing_id",
        "page",
        when(is_intact, "intact")
        .when(is_answered, "mended")
        .otherwise("lost")
        .alias("state"),
        when(is_answered, col("response_id")).alias("response_id"),
        col("replies").cast("bigint").alias("new_responses"),
        coalesce("recovered_orders", lit(0)).alias("recovered_orders"),
    )


def _extract_collection_records(
    responses: DataFrame, page_size: int, join_hint: str
) -> DataFrame:
    """Explode the answered pages into one row per record, with a ``record_id`` that preserves the source order."""
    valid_responses = responses.filter(col("answered"))
    products, stock, promotions = (
        explode_page_elements(
            valid_responses.filter(matches_entities(entity)), entity
        ).withColumns({"entity": lit(entity.name), "record_key": col(key_col)})
        for entity, _, (key_col, *_) in COLLECTIONS
    )
    counts = valid_responses.filter(col("page").isNull()).select(
        "entity",
        "listing_id",
        col("response_id").alias("count_id"),
        col("fetched_at").alias("counted_at"),
    )
    return (
        products.unionByName(stock, allowMissingColumns=True)
        .unionByName(promotions, allowMissingColumns=True)
        .join(counts.hint(join_hint), ["entity", "listing_id"], "left")
        .withColumn(
            "record_id",
            col("count_id") + (col("page").cast("bigint") - 1) * page_size + col("pos"),
        )
    )


def _with_completeness(
    records: DataFrame, responses: DataFrame, join_hint: str
) -> DataFrame:
    """Flag each record with whether its listing is ``complete``.

    A listing is complete if all its requests were answered and its distinct key count matches the reported count.
    A listing with no records produces one placeholder row to carry the flag.
    """
    listings = responses.groupBy("entity", "listing_id").agg(
        bool_and("answered").alias("answered"),
        F.max(when(col("page").isNull(), parse_reported_count())).alias("announced"),
    )
    key_counts = records.groupBy("entity", "listing_id").agg(
        count_distinct("record_key").alias("keys")
    )
    completeness = listings.join(
        key_counts, ["entity", "listing_id"], "left"
    ).withColumn(
        "complete",
        col("answered") & col("announced").eqNullSafe(coalesce("keys", lit(0))),
    )
    empty_listings = completeness.filter(col("keys").isNull()).select(
        "entity", "listing_id", "complete"
    )
    # A null-safe join gets its own shuffles, which lets adaptive query execution split a skewed listing.
    flags = completeness.select(
        col("entity").alias("collection"),
        col("listing_id").alias("listing"),
        "complete",
    )
    join_condition = (col("entity") == col("collection")) & col(
        "listing_id"
    ).eqNullSafe(col("listing"))
    flagged_records = records.join(flags.hint(join_hint), join_condition, "left").drop(
        "collection", "listing"
    )
    return flagged_records.unionByName(empty_listings, allowMissingColumns=True)
