"""Column lists and schemas for the feed's stores."""

from typing import NamedTuple

# The columns of a client's invoice file, in fact table order.
INVOICE_COLUMNS = (
    "trackingnumber",
    "accountnumber",
    "invoicenumber",
    "invoicedate",
    "shipdate",
    "zone",
    "servicetypecode",
    "servicetypedescription",
    "packagecode",
    "groundservicecode",
    "weightunit",
    "billedweight",
    "pieces",
    "payortype",
    "shipperstate",
    "shippercountry",
    "recipientstate",
    "recipientcountry",
    "currency",
    "chargecategory",
    "chargedescription",
    "chargeamount",
    "bundleno",
    "freightamt",
    "voldiscamt",
    "earneddiscamt",
    "autodiscamt",
    "perfpriceamt",
    "billeddiscountpct",
    "billeddiscountamt",
    "billednetfreightcharge",
    "loadtimestamp",
)

# Weight and monetary columns, parsed from free text into numbers during the load.
AMOUNT_COLUMNS = (
    "billedweight",
    "chargeamount",
    "freightamt",
    "voldiscamt",
    "earneddiscamt",
    "autodiscamt",
    "perfpriceamt",
    "billeddiscountpct",
    "billeddiscountamt",
    "billednetfreightcharge",
)

TEXT_COLUMNS = tuple(name for name in INVOICE_COLUMNS if name not in AMOUNT_COLUMNS)
KEY_COLUMNS = ("controlno", "childid")
FACT_COLUMNS = KEY_COLUMNS + INVOICE_COLUMNS

# Columns the load uses to identify a file's owner, and column names not allowed in uploads.
ROUTING_COLUMNS = ("controlno", "childid", "carrier")
RESERVED_COLUMNS = ("controlno", "clientid", "childid")

REGISTRY_SCHEMA = "client_id bigint, client_name string, client_order int"
UPLOADS_SCHEMA = (
    "file_path string, client_name string, file_name string, modified_at timestamp_ntz, "
    "content binary"
)
ARCHIVE_SCHEMA = "raw_name string, archived_at timestamp_ntz, content binary"
STAGED_SCHEMA = "staged_name string, staged_at timestamp_ntz, content binary"
LEDGER_SCHEMA = (
    "controlno bigint, clientid bigint, filename string, recordcount bigint, "
    "loadtimestamp timestamp_ntz, sourcesystem string, filehash string, carrier string"
)
FACTS_SCHEMA = "controlno bigint, childid bigint, " + ", ".join(
    f"{name} {'double' if name in AMOUNT_COLUMNS else 'string'}"
    for name in INVOICE_COLUMNS
)
PARSED_LINES_SCHEMA = (
    "staged_name string, record_no bigint, staged_at timestamp_ntz, controlno bigint, "
    "clientid bigint, "
    + ", ".join(f"{name} string" for name in (*INVOICE_COLUMNS, "carrier"))
)
INSPECTIONS_SCHEMA = (
    "staged_name string, version string, controlno bigint, childid bigint, recordcount bigint, "
    "checksum bigint, routing_status string, lacks_column boolean, has_bad_amount boolean, "
    "write_no bigint"
)
CHUNKS_SCHEMA = (
    "zone string, name string, stored_at timestamp_ntz, chunk_no bigint, path string, "
    "size_bytes bigint"
)


class FileKind(NamedTuple):
    """The store for one kind of file, and the columns holding the file name and timestamp."""

    store: str
    name: str
    time: str


UPLOAD = FileKind("uploads", "file_path", "modified_at")
STAGED_COPY = FileKind("staged", "staged_name", "staged_at")
ORIGINAL = FileKind("archive", "raw_name", "archived_at")
