"""Score document quality by its text and by the site it comes from.

A classifier on the text gives evidence for each document. Sites and their
sections add what their other documents show: each section's share of good
documents is drawn towards its site's, each site's towards that of the whole
corpus, the more so the fewer documents it has.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pollwise.llm.labelled import fit_logistic, labelled_sample
from pollwise.session import written_once

#: The least and most documents that the level above counts as.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
STOPS, MARKS = b".,;:!?'\"", b"!#$%&()*+-/<=>@[\\]^_`{|}~"


def text_traits(text: bytes) -> list[float]:
    """What a text looks like: capitals, digits, stops, marks, word and line lengths, repeats."""
    words, lines = text.split(), text.split(b"\n")
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / max(1, len(text))
    return [
        share(UPPER), share(DIGITS), share(STOPS), share(MARKS), min(1.0, 20 * share(MARKS)), min(1.0, 5 * share(UPPER)),
        min(40.0, len(text) / max(1, len(words))) / 10, len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines), float(np.log1p(len(words))) / 10, float(not words),
    ]


def _with_evidence(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traits = np.array([text_traits(text.as_py() or b"") for text in batch.column(3)]).reshape(-1, len(weights) - 1)
            value = np.clip(weights[0] + traits @ weights[1:], -30, 30)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(value)], names=["doc_id", "host", "path", "evidence"])

    schema = StructType([*docs.select("doc_id", "host", "path").schema, StructField("evidence", DoubleType())])
    return docs.select("doc_id", "host", "path", F.col("text").cast("binary")).mapInArrow(scan, schema)


def site_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, host, path): doc_id, evidence, site_share, score, keep.

    ``evidence`` is the classifier's log-odds from the text, ``site_share`` what the
    other documents of the section and site lead to expect, ``score`` the chance
    that the document is good given both. Documents without a host or path
    form groups of their own; null and empty texts are scored by their traits.
    The classifier learns from a bounded sample of labelled rows, the shares from all documents.
    """
    sample = labelled_sample(docs, labels, label).select(F.col("text").cast("binary"), "label")

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([text_traits(text.as_py()) for text in batch.column(0)], pa.list_(pa.float64())), batch.column(1)], names=["traits", "label"])

    rows = sample.mapInArrow(traits, "traits array<double>, label int").collect()
    good = np.array([row["label"] for row in rows], float)
    x = np.array([row["traits"] for row in rows]).reshape(len(rows), len(text_traits(b"")))
    weights = fit_logistic(x, good)
    scored = written_once(_with_evidence(docs, weights).withColumn("chance", 1 / (1 + F.exp(-F.col("evidence")))), "quality")

    sums = [F.count("*").alias("n"), F.sum("chance").alias("good")]
    paths = written_once(scored.groupBy("host", "path").agg(*sums, F.sum(F.col("chance") * (1 - F.col("chance"))).alias("noise")), "quality")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    n, total = paths.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    overall = (total + 1) / (n + 2)

    def strength(groups: DataFrame, n: str, good: str, around) -> float:
        """How many documents the level above counts as: what its spread leaves, by moments."""
        off = (F.col(good) / F.col(n) - around) ** 2
        found = groups.where(F.col(n) > 1).agg(F.sum(F.col(n) * off), F.sum(n), F.count("*")).first()
        spread = (found[0] or 0.0) / (found[1] or 1)
        chance = overall * (1 - overall)
        real = max(spread - chance * (found[2] or 0) / (found[1] or 1), 1e-9)
        return float(np.clip(chance / real - 1, LEAST_STRENGTH, MOST_STRENGTH))

    of_host = strength(hosts, "host_n", "host_good", F.lit(overall))
    both = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).select(paths["*"], "host_n", "host_good")
    of_path = strength(both, "n", "good", F.col("host_good") / F.col("host_n"))
    sites = both.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "n", "good", "host_n", "host_good")
    # A document's own chance is left out of what its site says about it.
    host_share = (F.col("host_good") - F.col("chance") + of_host * overall) / (F.col("host_n") - 1 + of_host)
    share = (F.col("good") - F.col("chance") + of_path * host_share) / (F.col("n") - 1 + of_path)
    share = F.least(F.greatest(share, F.lit(1e-3)), F.lit(1 - 1e-3))
    odds = F.col("evidence") + F.log(F.col("site_share") / (1 - F.col("site_share"))) - float(np.log(overall / (1 - overall)))
    return (
        scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
        .withColumn("site_share", share).withColumn("score", 1 / (1 + F.exp(-odds)))
        .select("doc_id", "evidence", "site_share", "score", (F.col("score") >= threshold).alias("keep"))
    )
