"""Small datasets and helpers for the corpus tests. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Output and internal column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "id key row node root count score predicted spans redacted_text fingerprint component_id kept n_links vector label "
    "item_id item words size start length offset token_ids leftover part rank range conversation lang_pred prediction "
    "page payload content first original dotted.name"
).split()


def make_df(
    spark: SparkSession, ddl: str, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from ``rows``, with extra columns to expose column name collisions."""
    schema = DataType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    extra_cols = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return (
        spark.createDataFrame(table, schema)
        .repartition(partitions)
        .withColumns(extra_cols)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows, partitions)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo pe da"
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + "." * (i % 9 == 8)
        for i in range(num_words)
    )


# Longer than two segments, so that it is processed in multiple blocks.
LONG_TEXT = generate_text(0, 100_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, LONG_TEXT),
    (9005, generate_text(9005, 40)),
    (9005, generate_text(9005, 40)),
    (None, generate_text(9006, 40)),
    (9007, "İstanbul ẞ 漢字 😀 e\u0301 \x00 \x01 \u00a0 ٣ <|endoftext|>"),
]


def read_sample_rows(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def reference_connected_components(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component, or None. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
