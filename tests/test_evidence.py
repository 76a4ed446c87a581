from hashlib import sha256

from freightbook import schemas
from freightbook.cli import main
from tests.support import (
    entry,
    list_files,
    make_df,
    invoice_csv,
    put,
    corrupt_column,
    to_sorted_tuples,
)


def test_each_request_returns_matching_records_or_failure_status(
    spark, tmp_path, registry, stores
):
    def append_to_archive(**objects: bytes):
        rows = [
            {"raw_name": f"zeta_{name}", "content": content}
            for name, content in objects.items()
        ]
        stores.archive.append(make_df(spark, schemas.ARCHIVE_SCHEMA, rows))

    disputed_record = {"trackingnumber": "T", "chargeamount": "(1.50)"}
    source_csv = invoice_csv(disputed_record, {"trackingnumber": "t"}, disputed_record)
    append_to_archive(unwanted=source_csv)
    corrupt_column(stores.archive.data_files(), "content")
    append_to_archive(
        good=source_csv,
        changed=source_csv,
        broken=source_csv + b'"',
        other=invoice_csv({}),
    )
    entries = [
        entry(1, "good", filehash=sha256(source_csv).hexdigest()),
        entry(2, "changed", filehash="of other bytes"),
        entry(3, "broken"),
        entry(4, "other"),
        entry(5, "gone"),
        entry(6, "good", clientid=99),
    ]
    stores.ledger.append(make_df(spark, schemas.LEDGER_SCHEMA, entries))
    registry.write.parquet(str(tmp_path / "feed/client_registry.parquet"))
    request_lines = [
        "controlno,trackingnumber",
        "1,T",
        "1,",
        *(f"{number},T" for number in range(1, 8)),
    ]
    put(tmp_path, {"requests.csv": "\n".join(request_lines).encode()})
    files_before = list_files(tmp_path / "feed")

    main(
        [
            "evidence",
            *(str(tmp_path / name) for name in ("feed", "requests.csv", "case")),
        ],
        spark,
    )

    result_df = spark.read.parquet(str(tmp_path / "case/records"))
    assert to_sorted_tuples(
        result_df, "controlno", "status", "raw_name", "record_no", "chargeamount"
    ) == [
        (1, "found", "zeta_good", 1, "(1.50)"),
        (1, "found", "zeta_good", 3, "(1.50)"),
        (2, "hash_mismatch", "zeta_changed", None, None),
        (3, "rejected", "zeta_broken", None, None),
        (4, "not_found", "zeta_other", None, None),
        (5, "not_archived", None, None, None),
        (6, "not_archived", None, None, None),
        (7, "no_entry", None, None, None),
    ]
    exported_files = {
        path.name: path.read_bytes() for path in list_files(tmp_path / "case/originals")
    }
    assert exported_files == {"zeta_good": source_csv}
    assert list_files(tmp_path / "feed") == files_before
