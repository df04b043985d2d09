"""Document quality by hierarchical empirical Bayes over hosts and their sections.

A text classifier gives every document a chance of being good. Hosts pool their
documents' chances and shrink towards the global share, sections of a host shrink
towards their host, each by a strength estimated from how much groups differ beyond
their sampling noise; so a site with few documents says little. A document's final
odds are its own evidence moved by what its section says beyond the global share.

Groups are plain grouped sums (combined before the shuffle), so a host with a third
of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.linear import Classifier, char_block, fit_classifier, labelled_sample
from taxilake.llm.tokens import set_aside, text_chunks

#: Documents are rejected under this posterior chance of being good.
MIN_POSTERIOR = 0.5
#: How far a section's posterior may move a document's log odds.
MAX_SITE_PULL = 2.0
_ADDED = ("evidence", "host_quality", "path_quality", "quality", "kept")


def _features(texts: list[bytes]) -> list:
    return [char_block(texts)]


def document_evidence(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``evidence``, the classifier's chance that a whole text is good; null texts are empty."""
    docs = docs.drop("evidence")
    place = docs.columns.index("text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["evidence double"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, batch.schema.names[place]):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(classifier.of(_features(texts)))],
                    names=[*part.schema.names, "evidence"])

    return docs.mapInArrow(run, schema)


def _shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Posterior mean ``name`` of each group's share, from its ``n`` and ``good`` and a prior share.

    The prior weighs as many documents as makes the spread of groups fit (method of
    moments for a beta-binomial), between 1 and 1,000.
    """
    groups = groups.withColumn("_p", F.least(F.greatest(prior, F.lit(1e-3)), F.lit(1 - 1e-3)))
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("_p"), 2)).alias("seen"),
        F.sum(F.col("_p") * (1 - F.col("_p"))).alias("noise"),
        F.sum(F.col("n") * F.col("_p") * (1 - F.col("_p"))).alias("room")).first()
    beyond = max((spread["seen"] or 0) - (spread["noise"] or 0), 0.0)
    share = min(beyond / spread["room"], 0.5) if spread["room"] else 0.0
    weight = min(max(1 / share - 1, 1.0), 1000.0) if share > 0 else 1000.0
    return groups.withColumn(name, (F.col("good") + weight * F.col("_p")) / (F.col("n") + weight)).drop("_p")


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame, host: str, path: str) -> DataFrame:
    """One row per (host, path) with host_quality and path_quality; null names are a group of their own."""
    paths = (scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path"))
             .agg(F.count("*").alias("n"), F.sum("evidence").alias("good")).checkpoint())
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    total = 0.5 if total is None else total
    hosts = _shrunk(hosts, F.lit(total), "host_quality").select(F.col("_host").alias("_h"), "host_quality")
    joined = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h"))).drop("_h")
    return (_shrunk(joined, F.col("host_quality"), "path_quality").drop("n", "good")
            .withColumn("global_quality", F.lit(float(total))))


def classify(docs: DataFrame, classifier: Classifier, host: str = "source", path: str = "lang") -> DataFrame:
    """Add evidence, host_quality, path_quality, quality (posterior) and ``kept`` to every row of ``docs``.

    Other columns of ``docs`` stay, but those named like an added one, which it replaces.
    Texts are scored once for the groups and once for the result, which costs less
    than storing them in between.
    """
    from taxilake.session import state_root
    state_root(docs.sparkSession)
    docs, own = set_aside(docs.drop(*_ADDED), host, path, "text")
    sites = site_posteriors(document_evidence(docs.select(host, path, "text"), classifier), host, path)
    scored = document_evidence(docs, classifier)
    pull = _log_odds(F.col("path_quality")) - _log_odds(F.col("global_quality"))
    odds = _log_odds(F.col("evidence")) + F.greatest(F.least(pull, F.lit(MAX_SITE_PULL)), F.lit(-MAX_SITE_PULL))
    return (scored.join(sites, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")), "left")
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", F.col("quality") >= MIN_POSTERIOR)
            .select(*own, *_ADDED))


def train(spark: SparkSession, source_dir: str) -> Classifier:
    """Fit the document classifier on the labelled documents of a folder of tables."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return fit_classifier(labelled_sample(docs, labels, F.col("quality")), _features)


def site_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posterior quality of every document, with its evidence and its site's."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    return classify(docs, train(spark, source_dir)).drop("text")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` whose posterior quality is high enough, with their own columns."""
    docs, own = set_aside(docs, "source", "lang", "text")
    return classify(docs, train(spark, source_dir)).where("kept").select(*own)
