from tests.support import (
    make_amendment,
    amendments,
    at,
    collect_multiset,
    cell,
    make_df,
    sale,
    sales,
    collect_tuples,
)
from tillhouse.operators import changes
from tillhouse.plans import corrections
from tillhouse.plans.refresh import rebuild_unified, write_unified
from tillhouse.schemas import (
    CORRECTIONS,
    SALE_CELLS_SCHEMA,
    SALE_COLUMNS,
    SILVER_BATCH,
    SILVER_STREAM,
    SILVER_UNIFIED,
)
from tillhouse.sources.drops import DropFolder

EXISTING_SALES = [
    sale("kept"),
    sale("fixed"),
    sale("cancelled"),
    sale("revived"),
    sale(""),
]
CHANGE_FEED = [
    make_amendment(9, at(days=1), sale_id="fixed", product="first"),
    make_amendment(2, at(days=2), sale_id=" fixed ", product=None),
    make_amendment(1, at(days=2), sale_id="fixed", product="loses the tie"),
    make_amendment(3, at(days=3), sale_id="fixed", price="0"),
    make_amendment(4, at(days=1), "DELETE", sale_id="cancelled"),
    make_amendment(5, at(days=1), "DELETE", sale_id="revived"),
    make_amendment(6, at(days=2), sale_id="revived", product="again"),
    make_amendment(7, at(days=1), sale_id="new"),
    make_amendment(8, at(days=1), "DELETE", sale_id="unknown"),
    make_amendment(10, at(days=1), "delete", sale_id="kept"),
    make_amendment(11, at(days=1), None, sale_id="kept"),
    make_amendment(12, at(days=1), "DELETE", sale_id=""),
    make_amendment(13, at(days=2), "DELETE", sale_id="  "),
]


def test_merge_applies_latest_valid_amendment_and_is_idempotent(
    spark, warehouse, either_join
):
    write_unified(warehouse, sales(spark, EXISTING_SALES))
    outcomes_df = corrections.merge_amendments(
        warehouse, amendments(spark, CHANGE_FEED)
    )
    assert dict(collect_tuples(outcomes_df)) == {
        "fixed": "replaced",
        "cancelled": "deleted",
        "revived": "replaced",
        "new": "inserted",
        "unknown": "ignored",
        "": "deleted",
    }
    merged_rows = collect_multiset(warehouse.read(SILVER_UNIFIED), *SALE_COLUMNS)
    assert {row[0]: row[3] for row in merged_rows} == {
        "kept": "Mug",
        "fixed": None,
        "revived": "again",
        "new": "Mug",
    }
    corrections.merge_amendments(warehouse, amendments(spark, CHANGE_FEED[::-1] * 2))
    assert (
        collect_multiset(warehouse.read(SILVER_UNIFIED), *SALE_COLUMNS) == merged_rows
    )


def test_refresh_preserves_latest_correction_per_sale(spark, warehouse, tmp_path):
    warehouse.replace(SILVER_BATCH, sales(spark, EXISTING_SALES))
    warehouse.replace(SILVER_STREAM, sales(spark, []))
    rebuild_unified(warehouse)
    lines = [
        "head",
        *(",".join(cell(sale_id).values()) for sale_id in ("branch", "new")),
    ]
    (tmp_path / "branch.csv").write_text("\n".join(lines))
    corrections.merge_drops(warehouse, DropFolder(str(tmp_path)))
    corrections.merge_amendments(warehouse, amendments(spark, CHANGE_FEED))
    newer_amendments = [
        make_amendment(20, at(days=5), "DELETE", sale_id="new"),
        make_amendment(21, at(days=5), sale_id="cancelled"),
    ]
    stale_amendment = make_amendment(22, at(hours=1), "DELETE", sale_id="fixed")
    corrections.merge_amendments(
        warehouse, amendments(spark, [*newer_amendments, stale_amendment])
    )
    merged_rows = collect_multiset(warehouse.read(SILVER_UNIFIED))
    assert sorted(row[0] for row in merged_rows) == [
        "branch",
        "cancelled",
        "fixed",
        "kept",
        "revived",
    ]

    warehouse.compact(CORRECTIONS)
    rebuild_unified(warehouse)
    assert collect_multiset(warehouse.read(SILVER_UNIFIED)) == merged_rows


def test_scd2_history_closes_each_version_at_next_valid_amendment(spark):
    history_df = changes.build_sale_history(
        sales(spark, EXISTING_SALES), amendments(spark, CHANGE_FEED * 2)
    )
    assert sorted(
        collect_tuples(
            history_df, "sale_id", "change_id", "valid_from", "valid_to", "is_current"
        ),
        key=repr,
    ) == [
        ("", None, None, at(days=2), False),
        ("cancelled", None, None, at(days=1), False),
        ("fixed", 1, at(days=2), at(days=2), False),
        ("fixed", 2, at(days=2), None, True),
        ("fixed", 9, at(days=1), at(days=2), False),
        ("fixed", None, None, at(days=1), False),
        ("kept", None, None, None, True),
        ("new", 7, at(days=1), None, True),
        ("revived", 6, at(days=2), None, True),
        ("revived", None, None, at(days=1), False),
    ]


def test_file_drops_keep_valid_record_from_last_file(spark):
    records = [
        cell(product="earlier file", file_name="a.csv"),
        cell(product="z", file_name="b.csv"),
        cell(product="y", file_name="b.csv"),
        cell(product="invalid", price="-1", file_name="c.csv"),
    ]
    upserts_df = changes.corrections_from_drops(
        make_df(spark, records, f"file_name string, {SALE_CELLS_SCHEMA}")
    )
    assert collect_tuples(
        changes.select_winning_corrections(upserts_df), "product", "_source", "_removed"
    ) == [("y", "BATCH_CSV", False)]


def test_missing_categories_are_imputed_with_product_mode(spark, either_join):
    categorized_rows = [
        sale(f"known {n}", category=category) for n, category in enumerate("CCBBA")
    ]
    imputable_rows = [sale(f"blank {n}", category="") for n in range(3)] + [
        sale("null", category=None)
    ]
    unmatched_rows = [
        sale("other case", product="MUG", category=None),
        sale("unnamed", product="", category=None),
    ]
    sales_df = sales(
        spark,
        [
            *categorized_rows,
            *imputable_rows,
            *unmatched_rows,
            sale("no clue", product="", category="A"),
        ],
    )
    imputed_df = changes.build_category_imputations(sales_df)
    assert dict(collect_tuples(imputed_df, "sale_id", "category")) == {
        row["sale_id"]: "B" for row in imputable_rows
    }
