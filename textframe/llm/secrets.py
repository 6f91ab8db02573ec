"""Secrets in every version of every text, by a ledger of content.

Each version is addressed by the SHA-256 of its content. The ledger records
which contents were scanned under which version of the rules, so a run scans
only pairs it hasn't seen, each content once however many paths hold it, and
then joins the findings back to all paths. Everything is built-in SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind, pattern, the group whose length counts, its least length. The last two patterns state that length
#: themselves, which finds the same runs without listing every short one.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
FINDINGS = "array<struct<start:int,kind_no:int,end:int>>"


def _spans(text: str, pattern: str, group: int, least: int, kind_no: int) -> Column:
    """Where the pattern matches, from the lengths of the matches and of the text between them."""
    whole, part = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    between = F.split(text, pattern, -1)
    walked = F.aggregate(
        F.arrays_zip(F.transform(whole, F.length).alias("size"), F.transform(part, F.length).alias("value"), F.transform(between, F.length).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.lit(None).cast(FINDINGS).alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(
                x["value"] >= least,
                F.concat(F.coalesce(acc["found"], F.array().cast(FINDINGS)), F.array(F.struct(
                    (acc["at"] + x["gap"]).alias("start"), F.lit(kind_no).alias("kind_no"), (acc["at"] + x["gap"] + x["size"]).alias("end")))),
            ).otherwise(acc["found"]).alias("found"),
        ),
    )["found"]
    return F.when(F.col(text).rlike(pattern), walked)


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text", rules: list[tuple] = RULES) -> DataFrame:
    """``versions`` with ``findings``: spans ordered by start, then by the order of the rules.

    ``ledger`` is a folder that this function adds to; give the same one to
    later runs to scan only new contents or new rules. A span has ``start``,
    ``kind_no`` (position in ``rules``) and ``end`` (exclusive), in code
    points. A null text counts as empty; a text without secrets has an empty
    array. A column of ``versions`` named ``findings`` is replaced.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text_col), F.lit(""))
    rules_id = spark.range(1).select(F.sha2(F.lit(repr(rules)), 256)).first()[0]
    path = f"{ledger}/rules={rules_id}"
    schema = f"blob string, findings {FINDINGS}"
    contents = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        contents = contents.join(spark.read.schema(schema).parquet(path).select("blob"), "blob", "left_anti")
    spans = [F.coalesce(_spans("content", pattern, group, least, k), F.array().cast(FINDINGS)) for k, (_, pattern, group, least) in enumerate(rules)]
    contents.dropDuplicates(["blob"]).select("blob", F.array_sort(F.concat(*spans)).alias("findings")).write.mode("append").parquet(path)

    # Two runs at once may both record a content; most have no finding and need no partner in the join.
    found = spark.read.schema(schema).parquet(path).where(F.size("findings") > 0).dropDuplicates(["blob"])
    marked = versions.drop("findings").withColumn("blob of the ledger", F.sha2(content, 256))
    joined = marked.join(found.withColumnRenamed("blob", "blob of the ledger"), "blob of the ledger", "left")
    return joined.drop("blob of the ledger").withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def redacted(text_col: str, mark: str = "[secret]") -> Column:
    """The text with each stretch of its ``findings`` replaced by ``mark``."""
    text = F.col(text_col)
    cut = F.aggregate(
        "findings",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(x["start"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark))).otherwise(acc["out"]).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size("findings") > 0, cut).otherwise(text)


def span_list(findings: Column, rules: list[tuple] = RULES) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kinds = F.array(*(F.lit(r[0]) for r in rules))
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.get(kinds, x["kind_no"]), x["start"], x["end"])), ",")
