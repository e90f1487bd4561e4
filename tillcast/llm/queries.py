"""Jobs that run the corpus operators on a data directory. Each reads its tables in full and reports on every row.

The directory holds ``documents``, ``benchmark``, ``labels``, ``conversations`` and ``embeddings`` as
``<name>.parquet``. Reports contain digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from tillcast.llm.chat import ChatTemplate, format_conversations
from tillcast.llm.decontamination import find_leaks
from tillcast.llm.jaccard import find_near_duplicate_groups
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.neighbours import build_index, search
from tillcast.llm.packing import pack_pieces, tokenize_into_pieces
from tillcast.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from tillcast.llm.sharding import assign_shards, with_shard_location, build_uniform_tree
from tillcast.llm.suffix_dedup import find_repeated_spans
from tillcast.llm.texts import text_bytes
from tillcast.llm.token_ledger import TokenLedger, count_tokens
from tillcast.llm.tokenizing import vocabulary_path
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24
ID_BYTES = 8
NUM_FOLDS = 5


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark ``item_ids`` and minimum word edit distance."""
    docs = corpus_table(spark, data_dir)
    leaks_by_doc = find_leaks(docs, corpus_table(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    matches_df = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    joined_df = docs.select("doc_id").join(matches_df, "doc_id", "left")
    return joined_df.select(
        "doc_id", isnotnull("min_edits").alias("contaminated"), item_ids, "min_edits"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str = VOCABULARY_FILE
) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        corpus_table(spark, data_dir), vocabulary_path(vocabulary)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shard_layout(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one.

    The shard depends only on the document id and the shard count. The default 24 shards fill two regions, so the next
    shard starts a third region and rows move only to that shard.
    """
    size = (octet_length(text_bytes()).cast("long") + ID_BYTES).alias("size")
    docs = corpus_table(spark, data_dir).select(
        "doc_id", size, crc32(text_bytes()).alias("text_crc32")
    )
    scaled_out_df = with_shard_location(
        docs, build_uniform_tree(num_shards + 1)
    ).withColumnRenamed("shard", "grown_shard")
    assigned_df = assign_shards(
        scaled_out_df, build_uniform_tree(num_shards)
    ).withColumn("law", lit("key"))
    return assigned_df.select(
        *docs.columns, "law", "shard", "slot", "grown_shard", "region", "rack"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ byte spans of an earlier one, with a digest of the rest."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_spans(corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        corpus_table(spark, data_dir), shingle_words, similarity
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(corpus_table(spark, data_dir, "conversations"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then recover the turns and the loss-contributing text from the output and hash them."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_text = array_join(
        transform(loss_segments, lambda segment: template.unescape(segment["text"])), ""
    )
    chats_df = format_conversations(turns, template)
    return chats_df.withColumns(
        {"turns": template.parse(col("formatted")), "loss": loss_text}
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. One fifth are ``held_out`` and excluded from training."""
    docs = corpus_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_quality_model(
        docs, corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = "initial",
    vocabularies: Sequence[str] = (VOCABULARY_FILE,),
) -> DataFrame:
    """Commit token counts to the ledger under ``output_dir`` and return its totals. Idempotent per batch id."""
    ledger = TokenLedger(spark, OutputFolder(spark, output_dir).path("token_ledger"))
    for path in map(vocabulary_path, vocabularies):
        ledger.commit(
            f"{batch_id}-{path.stem}", count_tokens(corpus_table(spark, data_dir), path)
        )
    return ledger.totals()


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, the positions of the four base names and the top rule confidence."""

    def join_labels(detections: Column) -> Column:
        return array_join(array_sort(array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", lambda detection: detection["base"])
    reported_detections = F.filter(
        "detections", lambda detection: detection["base"] | ~detection["suppressed"]
    )
    return scan_licenses(corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).cast("long").alias("first_word"),
        array_max(base_detections["first_word"]).cast("long").alias("last_word"),
        join_labels(base_detections).alias("base_labels"),
        join_labels(reported_detections).alias("labels"),
        coalesce(array_max(reported_detections["confidence"]), lit(0.0)).alias("score"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_every``."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % query_every == 0), k
    )
