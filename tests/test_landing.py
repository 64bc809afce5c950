"""Tests for landing, loading and archiving. All records, including malformed ones, are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import parse
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    get_final_plan,
    make_df,
    land_file,
    make_page_row,
    inject_failure,
    write_tables,
)
from tillhouse.plans import archive, load
from tillhouse.plans.extract import prepare_pages_for_landing, run_extract
from tillhouse.queries import extract, loading
from tillhouse.session import with_settings
from tillhouse.sources.landing import (
    FILE_FORMATS,
    StagedWrite,
    LandingZone,
    NoLandedFilesError,
)
from tillhouse.sources.lines import number_lines
from tillhouse.sources.paths import StoragePath
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.tables import read_table

JUNE, JULY = date(2025, 6, 30), date(2025, 7, 1)
USER = {"id": 1, "firstName": "A", "lastName": "B"}


@pytest.fixture
def pages(spark):
    return make_df(
        spark,
        "api_pages",
        make_page_row(
            1, "orders", [{"order_id": "o1", "_source": "forged", "note": None}]
        ),
        make_page_row(2, "users", [USER, USER | {"id": 1.5}]),
        make_page_row(3, "customers", [{"customer_id": "c1"}]),
        make_page_row(4, "customers", [], page_no=2, http_status=503),
    )


def read_zone_records(zone: LandingZone, area: str, entity: str) -> list[dict]:
    files = Path(str(zone.root), area, entity, f"ingestion_date={JULY}").glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_extract_lands_valid_records_and_quarantines_invalid_records(pages, zone):
    result = run_extract(pages, zone, ["orders", "users", "customers", "carts"])
    metadata = {
        "_source": "orders",
        "_batch_id": "b1",
        "_ingested_at": "2025-07-01T08:00:00+00:00",
    }
    assert read_zone_records(zone, "raw", "orders") == [
        {"order_id": "o1", "note": None} | metadata
    ]
    (quarantined,) = read_zone_records(zone, "quarantine", "users")
    assert (quarantined["bad_fields"], quarantined["record"]["id"]) == ("id", 1.5)
    assert zone.entities() == ["orders", "users"]
    assert (result.rows_landed, result.failed_batches) == (2, 1)
    statuses = [
        ("orders", "success"),
        ("users", "success"),
        ("customers", "failed"),
        ("carts", "empty"),
    ]
    assert_same_rows(result.entities.select("entity", "status"), statuses)


def test_extract_rerun_lands_only_newly_completed_batch(spark, pages, zone):
    run_extract(pages, zone)
    mtimes_before = get_file_mtimes(zone.root / "raw")
    retried_df = make_df(
        spark,
        "api_pages",
        make_page_row(5, "customers", [{"customer_id": "c2"}], page_no=2),
    )
    assert run_extract(pages.union(retried_df), zone).failed_batches == 0
    assert mtimes_before.items() < get_file_mtimes(zone.root / "raw").items()
    assert_same_rows(
        zone.scan_all().groupBy("entity").count(),
        [("orders", 1), ("users", 1), ("customers", 2)],
    )


def test_extract_rerun_reports_landed_batches_without_reparsing(pages, zone):
    first_run = run_extract(pages, zone, ["orders", "users"])
    rerun = run_extract(
        pages.withColumn("body", F.lit("unreadable by now")), zone, ["orders"]
    )
    assert_same_rows(rerun.batches, first_run.batches.where("entity = 'orders'"))


def test_extract_failure_during_write_publishes_nothing(pages, zone, monkeypatch):
    inject_failure(monkeypatch, StagedWrite, "write", after=True)
    with pytest.raises(Stopped):
        run_extract(pages, zone)
    assert zone.entities() == []
    run_extract(pages, zone)
    assert zone.scan_all().count() == 2


@pytest.mark.parametrize("moves", [2, 3, 5])
def test_extract_recovers_from_partial_commit_without_duplicates(
    pages, zone, monkeypatch, moves
):
    inject_failure(monkeypatch, StoragePath, "move_to", call=moves)
    with pytest.raises(Stopped):
        run_extract(pages, zone)
    run_extract(pages, zone)
    assert (zone.scan_all().count(), zone.landed_batches().count()) == (2, 2)
    assert len(read_zone_records(zone, "quarantine", "users")) == 1


def test_parquet_read_merges_schemas_across_runs(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path), "parquet")
    run_extract(
        make_df(
            spark, "api_pages", make_page_row(1, "orders", [{"price": 5, "old": True}])
        ),
        zone,
    )
    evolved_page = make_page_row(
        2,
        "orders",
        [{"price": "5", "Price": [1]}],
        "b2",
        fetched_at=datetime(2025, 7, 2),
    )
    run_extract(make_df(spark, "api_pages", evolved_page), zone)
    values_df = zone.read_columns("orders").select(
        *map(F.to_json, ("price", "Price", "old"))
    )
    assert_same_rows(values_df, [("5", None, "true"), ('"5"', "[1]", None)])
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.glob("raw/*/*/*.parquet")
    }
    assert codecs == {"SNAPPY"}


def test_parquet_load_matches_field_names_case_sensitively(spark, warehouse, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"), "parquet")
    run_extract(
        make_df(
            spark,
            "api_pages",
            make_page_row(1, "orders", [{"order_id": "o1"}, {"Order_ID": "o2"}]),
        ),
        zone,
    )
    load.append_new_files(zone, warehouse, [ORDERS])
    assert_same_rows(
        warehouse.read("raw.orders").select("order_id"), [("o1",), (None,)]
    )


def test_line_numbers_are_continuous_across_file_splits(zone, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(1, 400)]
    for name in ("a.json", "b c+%41.json"):
        land_file(zone.root, "orders", JULY, name, lines)
    assert zone.scan("orders").rdd.getNumPartitions() > 10
    assert_same_rows(
        number_lines(zone.scan("orders")).select(
            "file_path", "line_number", "json_text"
        ),
        [
            (f"raw/orders/ingestion_date={JULY}/{name}", number, text)
            for name in ("a.json", "b c+%41.json")
            for number, text in enumerate(lines, start=1)
        ],
    )


def test_archived_lines_can_be_restored_exactly(
    spark, awkward_dir, zone, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.lines.LINES_PER_PIECE", 50)
    lines_df = read_table(spark, awkward_dir, "landed_lines")
    zone.restore(lines_df)
    archive.archive_before(zone, warehouse, date.max)
    restored_zone = LandingZone(spark, str(tmp_path / "replayed"))
    restored_zone.restore(warehouse.read(archive.ARCHIVED_LINES))
    assert_same_rows(number_lines(restored_zone.scan_all()), lines_df)


def test_restore_preserves_sparse_line_numbers_without_extra_files(spark, zone):
    line_numbers = {
        "scattered.json": [-(2**63), *range(2, 900, 3), 2**63 - 1],
        "marked.json": [1],
    }
    lines_df = make_df(
        spark,
        "landed_lines",
        *(
            {
                "file_path": path,
                "line_number": n,
                "entity": "_a=b",
                "ingestion_date": JULY,
                "json_text": f"\ufeff\t{n}",
            }
            for path in line_numbers
            for n in line_numbers[path]
        ),
    )
    zone.restore(lines_df)
    assert len(zone.scan_all().inputFiles()) == 2
    assert_same_rows(number_lines(zone.scan_all()), lines_df)


def test_archive_rerun_adds_only_late_files_and_leaves_landing_zone_unchanged(
    zone, warehouse
):
    land_file(zone.root, "orders", JUNE, "a.json", ["1", "", "1"])
    land_file(zone.root, "orders", JULY, "b.json", ["2"])
    archive.archive_before(zone, warehouse, JULY)
    warehouse_mtimes = get_file_mtimes(warehouse.root)
    archive.archive_before(zone, warehouse, JULY)
    assert get_file_mtimes(warehouse.root) == warehouse_mtimes

    land_file(zone.root, "orders", JUNE, "late.json", ["3"])
    zone_mtimes = get_file_mtimes(zone.root)
    archive.archive_before(zone, warehouse, JULY)
    assert_same_rows(
        warehouse.read(archive.ARCHIVED_LINES).select("json_text"),
        [("1",), ("",), ("1",), ("3",)],
    )
    assert get_file_mtimes(zone.root) == zone_mtimes


def test_raw_tables_are_rebuilt_from_archive_and_remaining_files(zone, warehouse):
    land_file(zone.root, "orders", JUNE, "a.json", [{"order_id": "june"}])
    land_file(zone.root, "orders", JULY, "b.json", [{"order_id": "july"}])
    archive.archive_before(zone, warehouse, JULY)
    load.append_lines(warehouse.read(archive.ARCHIVED_LINES), warehouse, [ORDERS])
    assert_same_rows(warehouse.read("raw.orders").select("order_id"), [("june",)])
    load.append_new_files(zone, warehouse, [ORDERS])
    assert_same_rows(
        warehouse.read("raw.orders").select("order_id"), [("june",), ("july",)]
    )


def test_archive_is_not_published_on_source_mismatch(zone, warehouse, monkeypatch):
    land_file(zone.root, "orders", JUNE, "a.json", ["ab"])
    monkeypatch.setattr(
        archive,
        "number_lines",
        lambda *args: number_lines(*args).withColumn("json_text", F.lit("ba")),
    )
    with pytest.raises(archive.ArchiveMismatchError, match=r"a\.json"):
        archive.archive_before(zone, warehouse, JULY)
    assert warehouse.current().names() == []


def test_append_is_idempotent_and_records_rejection_reasons(zone, warehouse):
    land_file(
        zone.root,
        "orders",
        JULY,
        "a.json",
        [{"order_id": "o1"}, " ", {"order_item_id": 40000}, "{"],
    )
    load.append_new_files(zone, warehouse)
    land_file(zone.root, "orders", JULY, "b.json", [{"order_id": "o1"}])
    load.append_new_files(zone, warehouse)
    load.append_new_files(zone, warehouse)
    assert [table.count() for table in load.raw_tables(warehouse.current())] == [
        2,
        0,
        0,
    ]
    assert_same_rows(
        load.load_errors(warehouse.current()).select(
            "line_number", "column_name", "raw_field_value", "err_reason"
        ),
        [
            (3, "order_item_id", "40000", "not a whole smallint"),
            (4, None, "{", "not one valid JSON object"),
        ],
    )


def test_reload_day_reads_and_overwrites_only_target_partition(zone, warehouse):
    land_file(zone.root, "orders", JUNE, "a.json", [{"order_id": "june"}])
    land_file(zone.root, "orders", JULY, "b.json", [{"order_id": "july"}])
    load.reload_all_files(zone, warehouse, [ORDERS])
    land_file(zone.root, "orders", JUNE, "a.json", [{"order_id": "june, corrected"}])
    land_file(zone.root, "orders", JULY, "b.json", [{"order_id": "july, corrected"}])
    for _ in range(2):
        load.reload_day(zone, warehouse, ORDERS, JULY)
    assert_same_rows(
        warehouse.read("raw.orders").select("order_id"),
        [("june",), ("july, corrected",)],
    )


def test_schema_inference_preserves_all_fields_and_values(zone, warehouse):
    first = {
        "id": 1,
        "ID": "x",
        "price": 1,
        "huge": 2**62 + 1,
        "mixed": 5,
        "cart": [{"n": 1}],
        "never": None,
    }
    second = {
        "id": 2,
        "price": 1.5,
        "huge": 0.5,
        "mixed": "5",
        "cart": [{"n": 2, "gift": True}],
    }
    land_file(zone.root, "carts", JULY, "a.json", [first, "[]", second])
    for _ in range(2):
        assert load.reload_inferred(zone, warehouse) == ["carts"]
    carts_df = (
        warehouse.current().read_fields("raw_inferred.carts").drop("ingestion_date")
    )
    primitive_types = {"ID": "string", "id": "bigint", "price": "double"}
    assert dict(carts_df.dtypes) == primitive_types | dict.fromkeys(
        ["cart", "huge", "mixed", "never"], "variant"
    )
    records = [
        json.loads(text)
        for (text,) in carts_df.orderBy("id").select(F.to_json(F.struct("*"))).collect()
    ]
    assert [records[0] | {"never": None}, records[1]] == [first, second]
    assert_same_rows(
        warehouse.read("unreadable_lines.carts").select(
            "line_number", "raw_field_value"
        ),
        [(2, "[]")],
    )


def test_schema_inference_loads_empty_objects_and_skips_entities_without_objects(
    zone, warehouse
):
    land_file(zone.root, "pings", JULY, "a.json", [{}, {}])
    land_file(zone.root, "noise", JULY, "a.json", ["7"])
    assert load.reload_inferred(zone, warehouse) == ["pings"]
    assert_same_rows(warehouse.read("raw_inferred.pings"), [(JULY,), (JULY,)])


def test_missing_files_error_includes_entity_name(zone, warehouse):
    with pytest.raises(NoLandedFilesError, match="users"):
        load.reload_inferred(zone, warehouse, ["users"])


def test_wide_records_are_loaded_and_landed(spark, zone, warehouse, tmp_path):
    wide_record = {f"key {number}": number for number in range(10_001)}
    land_file(zone.root, "users", JULY, "a.json", [{"id": 1, "scores": wide_record}])
    assert load.reload_inferred(zone, warehouse) == ["users"]
    assert (
        json.loads(
            warehouse.read("raw_inferred.users").select(F.to_json("scores")).first()[0]
        )
        == wide_record
    )

    pages = [
        make_page_row(1, "customers", [wide_record]),
        make_page_row(2, "orders", [{"order_id": "o1"}]),
    ]
    column_stats_df = extract.extract_land_parquet(
        spark, write_tables(tmp_path, api_pages=pages)
    )
    assert_same_rows(
        column_stats_df.groupBy("entity").count(),
        [("customers", 10_004), ("orders", 4)],
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_all_file_formats_preserve_values(spark, tmp_path, file_format):
    record = f'{{"order_id": "o1", "price_cents": 1e400, "a": [9007199254740993e0, 1{"0" * 38}7, 2e23], "b": "1e400"}}'
    zone = LandingZone(spark, str(tmp_path), file_format)
    run_extract(
        make_df(
            spark,
            "api_pages",
            make_page_row(1, "orders", [], body=f'{{"data": [{record}]}}'),
        ),
        zone,
    )
    assert parse(zone.scan("orders").first().json_text).items() >= parse(record).items()


def test_typed_parquet_supports_predicate_pushdown_and_loading(
    spark, pages, warehouse, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "zone"), "typed-parquet")
    records = [
        {"price_cents": "7", "order_approved_at": "2025-07-01T02:00:00.000001+02:00"},
        {"price_cents": "free"},
    ]
    run_extract(
        pages.union(
            make_df(spark, "api_pages", make_page_row(9, "orders", records, "b2"))
        ),
        zone,
    )
    filtered_df = zone.read_columns("orders").where("price_cents < 10")
    assert filtered_df.count() == 1 and "LessThan(price_cents,10)" in get_final_plan(
        filtered_df
    )
    assert json.loads(zone.read_columns("users").first().other_fields) == USER
    load.append_new_files(zone, warehouse, [ORDERS])
    loaded_df = warehouse.read("raw.orders").select("price_cents", "order_approved_at")
    assert_same_rows(loaded_df, [(None, None), (7, datetime(2025, 7, 1, 0, 0, 0, 1))])
    assert_same_rows(
        warehouse.read("load_errors.orders").select("raw_field_value"), [("free",)]
    )


def test_landing_shuffles_response_bodies_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = read_table(spark, sample_dir, "api_pages")
    accepted_df = pages.selectExpr(
        "entity",
        "response_id",
        "fetched_at AS ingestion_date",
        "fetched_at AS ingested_at",
    )
    plan_above_scan, _, scans = get_final_plan(
        prepare_pages_for_landing(pages, accepted_df)
    ).partition("FileScan")
    assert "body" in scans.splitlines()[0] and plan_above_scan.count("Exchange") == 1


def test_landed_file_count_is_bounded_by_shuffle_partitions_plus_days(spark, zone):
    responses = [
        make_page_row(
            1000 * n,
            "orders",
            [{"order_id": f"o{n}"}],
            f"b{n}",
            fetched_at=datetime(2025, 7, 1 + n % 6),
        )
        for n in range(120)
    ]
    run_extract(make_df(spark, "api_pages", *responses), zone)
    landed_df = zone.scan("orders")
    assert (
        len(landed_df.inputFiles())
        < int(spark.conf.get("spark.sql.shuffle.partitions")) + 6
    )
    assert_same_rows(
        landed_df.select(
            F.get_json_object("json_text", "$.order_id"), F.day("ingestion_date")
        ),
        [(f"o{n}", 1 + n % 6) for n in range(120)],
    )


def test_extract_rerun_skips_write_when_only_failed_batches_remain(
    zone, pages, monkeypatch
):
    first_run = run_extract(pages, zone)
    inject_failure(monkeypatch, StagedWrite, "write")
    assert_same_rows(run_extract(pages, zone).batches, first_run.batches)


def test_incremental_scan_reads_only_new_files(zone):
    for day, name in ((JUNE, "a.json"), (JUNE, "b c.json"), (JULY, "a.json")):
        land_file(zone.root, "orders", day, name, [f"{day} {name}"])
    loaded_files_df = zone.files("orders").where(F.col("file_path").endswith("a.json"))
    assert_same_rows(
        zone.scan_new("orders", loaded_files_df).select("json_text"),
        [(f"{JUNE} b c.json",)],
    )
    assert zone.scan_new("orders", loaded_files_df).rdd.getNumPartitions() == 1
    assert zone.scan_new("orders", zone.files("orders")) is None


def test_partition_reload_restores_only_target_date(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        LandingZone,
        "restore",
        lambda _, df: plans.append(df._jdf.queryExecution().toString()),
    )
    loading.raw_partition_reload(
        with_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}),
        sample_dir,
        JULY,
    )
    assert f"EqualTo(ingestion_date,{JULY})" in plans[0]


def test_reloads_read_expired_files_from_archive(spark, zone, warehouse, tmp_path):
    retained_zone = LandingZone(spark, str(tmp_path / "remaining"))
    land_file(zone.root, "orders", JUNE, "expired.json", [{"order_id": "expired"}, "{"])
    for root in (zone.root, retained_zone.root):
        land_file(root, "orders", JUNE, "both.json", [{"order_id": "both"}])
        land_file(root, "orders", JULY, "new.json", [{"order_id": "new"}])
    archive.archive_before(zone, warehouse, JULY)
    load.reload_inferred(retained_zone, warehouse)
    load.reload_all_files(retained_zone, warehouse, [ORDERS])
    full_reload_df = warehouse.read("raw.orders")
    load.reload_day(retained_zone, warehouse, ORDERS, JUNE)
    for df in (
        full_reload_df,
        warehouse.read("raw.orders"),
        warehouse.read("raw_inferred.orders"),
    ):
        assert_same_rows(df.select("order_id"), [("expired",), ("both",), ("new",)])
    errors_df = warehouse.read("load_errors.orders").select("file_path", "line_number")
    assert_same_rows(errors_df, [(f"raw/orders/ingestion_date={JUNE}/expired.json", 2)])


def test_jobs_do_not_modify_external_session_config(spark, tmp_path):
    external_spark = with_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
    )
    text = '{"id": 1, "id": null, "ID": 2}'
    line = {
        "file_path": "a.json",
        "line_number": 1,
        "entity": "pings",
        "ingestion_date": JULY,
        "json_text": text,
    }
    page = make_page_row(1, "pings", [], body=f'{{"data": [{text}]}}')
    data_dir = write_tables(tmp_path, landed_lines=[line], api_pages=[page])
    conf_before = external_spark.conf.getAll
    non_null_counts_df = loading.load_raw_replace(external_spark, data_dir).select(
        "column_name", "filled_count"
    )
    assert_same_rows(non_null_counts_df, [("id", 0), ("ID", 1), ("ingestion_date", 1)])
    assert_same_rows(
        extract.extract_land_json(external_spark, data_dir).select("field_count"),
        [(5,)],
    )
    assert external_spark.conf.getAll == conf_before
