"""Queries that run each operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql
from tamiz.llm import chat, chunked_bpe, pivot_search, token_files
from tamiz.llm.jaccard_join import JaccardJoin
from tamiz.llm.line_dedup import deduplicate_lines
from tamiz.llm.mixing import mix_sources
from tamiz.llm.quality_ranker import score_quality
from tamiz.llm.quality_rules import apply_rules
from tamiz.llm.toxicity import ToxicityModel
from tamiz.runtime import new_folder, ensure_min_partitions, materialize_lookup
from tamiz.sources.tables import read_table

# Holdout predicates: these documents' labels are excluded from training and reserved for evaluation.
HELD_OUT_FOR_TOXICITY = "crc32(string(doc_id)) % 3 = 1"
HELD_OUT_FOR_QUALITY = "crc32(string(doc_id)) % 4 = 2"

TOXICITY_THRESHOLD = 0.7


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the number and total word count of its toxic passages."""
    docs = _read_documents(spark, sf_dir)
    model = ToxicityModel.fit(
        docs, training_labels(spark, sf_dir, "toxic", HELD_OUT_FOR_TOXICITY)
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HELD_OUT_FOR_TOXICITY} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "size(passages) AS n_passages",
        "aggregate(passages, 0L, (total, passage) -> total + passage.n_words) AS n_passage_words",
    )


def token_stream(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read back each document's offset, length and checksum."""
    token_dir = out_dir or new_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, sf_dir, "documents"), token_dir)
    return token_files.read_tokens(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it matches one of the corpus's language references."""
    return apply_rules(_read_documents(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = pivot_search.quantize(read_table(spark, sf_dir, "embeddings"))
    return pivot_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin.of(_read_documents(spark, sf_dir)).classes()


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return encode_with_digests(_read_documents(spark, sf_dir)).drop("ids")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on (good, bad) document pairs."""
    labels = training_labels(spark, sf_dir, "quality", HELD_OUT_FOR_QUALITY)
    return score_quality(_read_documents(spark, sf_dir), labels).selectExpr(
        "doc_id",
        f"{HELD_OUT_FOR_QUALITY} AS held_out",
        "score",
        "int(accepted) AS predicted",
        "strength",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning per-document line counts and a digest of the remaining text."""
    deduplicated = deduplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(nvl(text, ''), 256) AS kept_sha256"
    )


def chat_digests(
    turns: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format and re-parse each conversation, returning sizes and digests of its turns and training target text.

    A digest needs the whole conversation in one row, so only multipart conversations are reassembled.
    """
    part_expr = chat.part_number(turns_per_part)
    multipart_flags = turns.groupBy("conv_id").agg(
        *sql.columns(continues=f"min({part_expr}) < max({part_expr})")
    )
    multipart_ids = materialize_lookup(
        multipart_flags.where("continues").selectExpr("conv_id AS continued_id")
    )

    def format_and_parse(join_type: str) -> DataFrame:
        selected_turns = turns.join(
            multipart_ids,
            turns["conv_id"].eqNullSafe(multipart_ids["continued_id"]),
            join_type,
        )
        return chat.parse_chats(
            chat.format_chats(selected_turns, turns_per_part=turns_per_part)
        ).selectExpr(
            "conv_id",
            "part",
            "bigint(size(turns)) AS n_turns",
            "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '') AS transcript",
            "learned_text",
            "bigint(length(formatted)) AS formatted_chars",
        )

    ordered_concat = "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '')"
    aggregations = sql.columns(
        n_turns="sum(n_turns)",
        transcript=ordered_concat.format("transcript"),
        learned_text=ordered_concat.format("learned_text"),
        formatted_chars="sum(formatted_chars)",
    )
    conversations = (
        format_and_parse("anti")
        .drop("part")
        .unionByName(format_and_parse("semi").groupBy("conv_id").agg(*aggregations))
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(learned_text)) AS loss_chars",
        "sha2(learned_text, 256) AS loss_sha256",
        "formatted_chars",
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the ids and decoded text."""
    return chunked_bpe.encode(docs, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "ids",
    )


def training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, holdout_expr: str
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .where(f"NOT ({holdout_expr})")
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, sf_dir, "documents"))
