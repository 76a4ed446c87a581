"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    " \t\x0b\x0c\r lead and trail \r\n",
    "no\xa0break\u2003spaces\u0085and\x1ccontrols\x00here",
    "Ünïcödé ÉÀ İstanbul ǅ ß ΟΔΥΣΣΕΥΣ e\u0301 J\u030c",
    "\ufeff漢字だけの文。😀 emoji 👩\u200d🔬 \U00011f04\U00010940",
    "It's they'll  'd  we'RE,a.b ,c .5 1,000.25",
    "a  <|endoftext|>  b<|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext",
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "bytes",
    "finding",
    "findings",
    "ids",
    "kept",
    "Looked_Up",
    "looked_up_id",
    "masked",
    "n_words",
    "root",
    "rules",
    "score",
    "spans",
    "text_hash",
    "votes",
    "a.b`c",
)


def documents_table(rows: Iterable[tuple[int | None, str | None]]) -> pa.Table:
    """Build an Arrow table from (id, text) rows, plus extra columns with conflicting names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return pa.table(
        columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.repeat("own", len(rows)))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(documents_table(rows))


def write_corpus(
    folder: Path, rows: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    pq.write_table(documents_table(rows), folder / "documents.parquet")
    benchmark = (
        documents_table(items).select([0, 1]).rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows for ``texts`` and the edge-case texts.

    The result includes negative and positive ids, a duplicate row and a row with a null id.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-3))
    return [*rows, rows[0], (None, rows[1][1])]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def random_words(
    rng: random.Random, count: int, alphabet: str = "aeioubdgklmnrst"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_prose(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdgklmnrst"
) -> str:
    """Generate sentences of ten random words, three sentences per line."""
    sentences = [
        " ".join(random_words(rng, 10, alphabet)).capitalize() + "."
        for _ in range(num_words // 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))


def embeddings_table(
    rows: Iterable[tuple], element_type: pa.DataType | None = None
) -> pa.Table:
    """Build an Arrow table from (id, vector) rows, plus extra columns with conflicting names."""
    rows = list(rows)
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array(
            [vector for _, vector in rows], pa.list_(element_type or pa.float32())
        ),
    }
    extra_columns = (
        "block",
        "node",
        "query",
        "rank",
        "score",
        "whitened",
        "deviation",
        "entry",
        "a.b`c",
    )
    return pa.table(columns | dict.fromkeys(extra_columns, pa.repeat("own", len(rows))))


def write_embeddings(folder: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(embeddings_table(rows), folder / "embeddings.parquet")
    return str(folder)
