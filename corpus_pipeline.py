"""Pipeline that turns raw documents into packed training sequences using the :mod:`tillcast.llm` operators.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. See the operators' docstrings for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.jaccard import drop_near_duplicates
from tillcast.llm.packing import pack_pieces, tokenize_into_pieces
from tillcast.llm.quality import fit_quality_model, filter_by_quality_score
from tillcast.llm.queries import VOCABULARY_FILE, corpus_table
from tillcast.llm.suffix_dedup import remove_repeats
from tillcast.llm.tokenizing import vocabulary_path
from tillcast.sources.outputs import OutputFolder

# Any passage of over 50 words exceeds this length, while a common phrase or a license line does not.
PASSAGE_BYTES = 100


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the k-NN classifier scores as low quality. Null and empty texts get the mean label."""
    model = fit_quality_model(
        corpus_table(spark, sf_dir), corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long passage only in the first document containing it and recompute ``n_chars``. Drops no rows."""
    return remove_repeats(docs, PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with up to 20% of its words edited."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids, checksum and position in a 2,048-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, vocabulary_path(VOCABULARY_FILE))
    ).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is saved under its stage name and read back."""
    output_folder = OutputFolder(spark, output_dir)
    docs = corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = output_folder.save(name, stage(spark, docs, sf_dir))
    return docs
