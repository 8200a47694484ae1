"""Token lookups against small word tables (stop words, sentiment lexicons).

A word table with at most ``LITERAL_LOOKUP_LIMIT`` rows is shipped inside the
plan; the row count is checked before anything is collected. Membership tests
become ``isin``, which Catalyst plans as a hash set. Value lookups use literal
maps split into hash buckets (a handful of entries each, bucketed by Spark's
own ``hash``), because Spark searches a literal map linearly.

A longer table is joined instead: tokens are exploded with their position,
left-joined to the table (a shuffle on the token; AQE splits skewed tokens), and
gathered back per row in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.settings import LITERAL_LOOKUP_LIMIT

ENTRIES_PER_BUCKET = 4


def small_table_rows(table: DataFrame, limit: int = LITERAL_LOOKUP_LIMIT) -> list | None:
    """The rows of ``table`` if it has at most ``limit`` of them, else None."""
    probe = table.limit(limit + 1).collect()
    return probe if len(probe) <= limit else None


def sql_literal(value, type_name: str) -> str:
    """A SQL literal of ``value`` cast to ``type_name``; text goes through hex, so any content is safe."""
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(value, str):
        return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    return f"CAST('{value!r}' AS {type_name})"


def _bucket(c: Column, buckets: int) -> Column:
    return F.pmod(F.hash(c), F.lit(buckets))


def bucketed_lookup(table: DataFrame, key: str, value_cols: list[str], limit: int):
    """A function giving the SQL of token -> struct(value columns) or null; None if ``table`` is too long."""
    rows = table.select(key, *value_cols, F.hash(F.col(key)).alias("_h")).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    buckets = max(1, len(rows) // ENTRIES_PER_BUCKET)
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    struct_type = "struct<" + ",".join(f"{c}:{types[c]}" for c in value_cols) + ">"
    per_bucket: list[list] = [[] for _ in range(buckets)]
    seen = set()
    for r in rows:
        if r[key] is None:
            continue
        seen.add(r[key])
        # Python's % on a positive modulus equals Spark's pmod.
        per_bucket[r["_h"] % buckets].append(r)

    def as_map(entries: list) -> str:
        if not entries:
            return f"CAST(map() AS map<string,{struct_type}>)"
        keys = ", ".join(sql_literal(r[key], "string") for r in entries)
        values = ", ".join(
            "named_struct(" + ", ".join(f"'{c}', {sql_literal(r[c], types[c])}" for c in value_cols) + ")"
            for r in entries
        )
        return f"map_from_arrays(array({keys}), array({values}))"

    maps = "array(" + ", ".join(as_map(b) for b in per_bucket) + ")"
    present = ", ".join(sql_literal(k, "string") for k in sorted(seen)) or "NULL"

    def lookup_sql(var: str) -> str:
        """SQL for: struct of the values of token ``var``, null if not listed."""
        probe = f"try_element_at(element_at({maps}, pmod(hash({var}), {buckets}) + 1), {var})"
        return f"CASE WHEN {var} IN ({present}) THEN {probe} END"

    return lookup_sql


def annotate_tokens(
    df: DataFrame,
    row_id: str,
    tokens_col: str,
    table: DataFrame,
    key: str,
    value_cols: list[str],
    out_col: str,
    limit: int = LITERAL_LOOKUP_LIMIT,
) -> DataFrame:
    """Add ``out_col``: array of struct(tok, <value_cols>) aligned with ``tokens_col``.

    Tokens absent from ``table`` get nulls. Of a token listed more than once, the
    row with the least values counts. ``row_id`` must be unique per row; it is
    only used on the join path.
    """
    table = table.groupBy(key).agg(F.min(F.struct(*value_cols)).alias("_least")).select(key, "_least.*")
    lookup_sql = bucketed_lookup(table, key, value_cols, limit)
    if lookup_sql is not None:
        # One parsed expression: the lambda, the hashed maps and the key set.
        fields = ", ".join(f"'{c}', v.{c}" for c in value_cols)
        looked = F.expr(f"transform(`{tokens_col}`, t -> named_struct('tok', t, 'v', {lookup_sql('t')}))")
        tmp = df.withColumn("_looked", looked)
        flat = F.expr(f"transform(_looked, x -> named_struct('tok', x.tok, {fields.replace('v.', 'x.v.')}))")
        return tmp.withColumn(out_col, flat).drop("_looked")
    exploded = df.select(row_id, F.posexplode(tokens_col).alias("pos", "tok"))
    joined = exploded.join(table.withColumnRenamed(key, "tok"), "tok", "left")
    gathered = joined.groupBy(row_id).agg(
        F.sort_array(F.collect_list(F.struct("pos", "tok", *value_cols))).alias("_ann")
    )
    gathered = gathered.select(
        row_id,
        F.transform("_ann", lambda a: F.struct(a["tok"].alias("tok"), *[a[c].alias(c) for c in value_cols])).alias(out_col),
    )
    out = df.join(gathered, row_id, "left")
    empty = F.array().cast(out.schema[out_col].dataType)
    return out.withColumn(out_col, F.coalesce(F.col(out_col), empty))


def drop_listed(
    df: DataFrame,
    row_id: str,
    tokens_col: str,
    words: DataFrame,
    word_col: str,
    out_col: str,
    limit: int = LITERAL_LOOKUP_LIMIT,
) -> DataFrame:
    """Add ``out_col``: ``tokens_col`` without the tokens listed in ``words``, order kept.

    Unlike ``array_except`` this keeps repeated tokens.
    """
    listed = words.select(F.col(word_col).alias("_w")).filter(F.col("_w").isNotNull())
    rows = small_table_rows(listed, limit)
    if rows is not None:
        stop = sorted({r["_w"] for r in rows})
        if not stop:
            return df.withColumn(out_col, F.col(tokens_col))
        listed_sql = ", ".join(sql_literal(w, "string") for w in stop)
        return df.withColumn(out_col, F.expr(f"filter(`{tokens_col}`, t -> NOT t IN ({listed_sql}))"))
    marked = listed.distinct().withColumn("_listed", F.lit("1"))
    ann = annotate_tokens(df, row_id, tokens_col, marked, "_w", ["_listed"], "_ann_sw", limit)
    return ann.withColumn(
        out_col,
        F.transform(F.filter("_ann_sw", lambda a: a["_listed"].isNull()), lambda a: a["tok"]),
    ).drop("_ann_sw")
