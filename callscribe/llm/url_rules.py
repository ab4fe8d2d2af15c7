"""URL filters: judge each URL by the longest rule for its host and path, by a sorted sweep.

With its labels reversed (``org.example.blog.``), a host's key begins with the key of every domain
above it. A rule for a domain thus covers an interval of keys. URLs and rules are dealt out by key
ranges, a rule to every range that its interval meets, and each task walks through its keys in
order. It keeps a stack of the rules whose interval is open; nested domains lie on top of each
other. Only the stack's rules are compared with a URL's path.

URLs of one host are spread over ranges by a hash after the key, so a host with a large share of
all URLs doesn't end up in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscribe.session import ship_package

#: Keys looked at to cut the ranges, for each range; about so many.
SAMPLED_KEYS = 64

_AFTER = "\U0010ffff"  # sorts after every key that continues a domain's key


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    before_query = F.coalesce(F.split(rest, "[?#]", 2)[0], F.lit(""))
    host = F.split(before_query, "/", 2)[0]
    path = F.substring(before_query, F.length(host) + 1, F.length(before_query))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (beginning with a slash) and ``verdict``. A rule fits its host
    and all subdomains where the URL's path starts with the rule's. The longest rule, host and path
    together, wins; at equal length the longer host, then the verdict that sorts last. ``rule`` is
    host and path joined, null where none fits and ``default`` holds.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host, path = url_parts(F.col(url_column).cast("string"))
    urls = pages.select(F.col(id_column).alias("_id"), host.alias("host"), path.alias("path"))
    # After the host's key comes a character below all others, then a hash that spreads its URLs.
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64("_id", "path"))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The share that is looked at shrinks as the table grows, so that the driver gets about as many keys from any table.
    share = min(1.0, SAMPLED_KEYS * ranges / max(1, pages.count()))
    sample = sorted(r.key for r in urls.select("key").where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < int(share * (1 << 40))).collect())
    cuts = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, k.as_py()) for k in keys], pa.int32())

    rule_key = host_key(F.translate(F.col("host"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    opened = rules.where("host is not null and path is not null").select(rule_key.alias("key"), "host", "path", "verdict")
    covered = F.sequence(range_of("key"), range_of(F.concat("key", F.lit(_AFTER))))
    nothing = F.lit(None)
    events = opened.select(
        F.explode(covered).alias("range"), "key", F.lit(0).alias("kind"), nothing.cast(pages.schema[id_column].dataType).alias("_id"), "host", "path", "verdict"
    ).unionByName(urls.select(range_of("key").alias("range"), "key", F.lit(1).alias("kind"), "_id", "host", "path", nothing.cast("string").alias("verdict")))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active: list[tuple[str, list[tuple]]] = []  # keys of open domains, outermost first, and their rules
        for batch in batches:
            rows, rule, verdict = [], [], []
            columns = (batch.column(k).to_pylist() for k in ("key", "kind", "host", "path", "verdict"))
            for at, (key, kind, host, path, says) in enumerate(zip(*columns, strict=True)):
                while active and not key.startswith(active[-1][0]):
                    active.pop()
                if kind == 0:
                    if not active or active[-1][0] != key:
                        active.append((key, []))
                    active[-1][1].append((len(host) + len(path), len(host), says or "", path, host + path))
                    continue
                fitting = max((r for _, own in active for r in own if path.startswith(r[3])), default=None)
                rows.append(at)
                rule.append(fitting and fitting[4])
                verdict.append(fitting[2] if fitting else default)
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(k) for k in ("_id", "host", "path")), pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=["_id", "host", "path", "rule", "verdict"],
            )

    kind = pages.schema[id_column].dataType.simpleString()
    together = events.repartitionById(len(cuts) + 1, "range").sortWithinPartitions("key", "kind")
    return together.mapInArrow(sweep, f"_id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("_id", id_column)
