"""Column expressions and projections that the text operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once. An expression used in a lambda is otherwise computed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def content_hash(text: Column | str) -> Column:
    """A hash that, beside `doc_id`, tells apart rows that share an id or have none."""
    return xxhash64(null_to_empty(text))


def quoted_columns(rows: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of `rows`, whatever characters their names hold."""
    return [
        rows["`" + name.replace("`", "``") + "`"]
        for name in rows.columns
        if name.lower() not in without
    ]


def join_results(
    documents: DataFrame, results: DataFrame, once: bool = False
) -> DataFrame:
    """`documents` with the other columns of `results`, which has at most one row per `doc_id` and `edition`.

    With `once`, only one of the rows that agree in those two is kept, which costs no further shuffle.
    """

    def key(own_edition: Column) -> Column:
        return struct(
            col("doc_id").cast("long").alias("doc_id"), own_edition.alias("edition")
        )

    added = tuple(name for name in results.columns if name not in ("doc_id", "edition"))
    # The key is made before the join, so that the text is shuffled only if something after the join reads it.
    unused_name = "key" + "_" * max(map(len, documents.columns))
    keyed = documents.withColumn(unused_name, key(content_hash("text")))
    keyed = keyed.select(*quoted_columns(keyed, added))
    results = results.select(key(col("edition")).alias(unused_name), *added)
    return (
        (keyed.dropDuplicates([unused_name]) if once else keyed)
        .join(results, unused_name, "left")
        .drop(unused_name)
    )


def nest_extra_columns(documents: DataFrame) -> DataFrame:
    """`doc_id`, `text` and the struct `others`, in which the remaining columns are safe from being replaced."""
    return documents.select(
        "doc_id", "text", struct(*quoted_columns(documents, ("text",))).alias("others")
    )


def unnest_extra_columns(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Rows that came from `boxed(like)`, with the columns of `like` again."""
    others = col("others")
    return rows.select(
        *(
            name if name.lower() == "text" else others[name].alias(name)
            for name in like.columns
        )
    )
