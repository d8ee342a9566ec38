"""Jobs that apply the corpus operators to whole tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm import languages, mixing, toxicity
from nightlog.llm.alignment import align
from nightlog.llm.digest_index import new_index
from nightlog.llm.ngram_join import similar_documents
from nightlog.llm.packing import pack
from nightlog.llm.passages import remove_repeated
from nightlog.llm.privacy import KINDS, sanitise
from nightlog.llm.secrets import FORMS, find_secrets
from nightlog.llm.tables import read_table, spans_text
from nightlog.llm.tokens import default_folder
from nightlog.llm.whitening import whiten

#: Documents with this score count as toxic.
TOXIC = 0.7

#: Labelled documents that a classifier learns from at most.
TRAINING_ROWS = 20_000

#: Wanted shares of the training mix: languages, with little text of low quality.
TARGETS = {"en good": 0.60, "de good": 0.13, "fr good": 0.13, "es good": 0.09,
           "en poor": 0.02, "de poor": 0.01, "fr poor": 0.01, "es poor": 0.01}


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Documents packed into training windows of 1024 tokens: one row per piece."""
    return pack(read_table(spark, base, "documents"), default_folder()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _sha256(spans: Column) -> Column:
    return F.sha2(spans_text(spans).cast("binary"), 256)


def _counted(found: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in documents, and the terms that give it away."""
    found = sanitise(read_table(spark, base, "documents"))
    return found.select("doc_id", *_counted(F.col("entities"), KINDS), _sha256(F.col("entities")).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def unrepeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages that another document has already."""
    return remove_repeated(read_table(spark, base, "documents"))


def labelled(spark: SparkSession, base: str, label: str, kept: Column | None = None) -> DataFrame:
    """Documents with their ``label``, for at most ``TRAINING_ROWS`` labelled rows, drawn by a
    hash of ``doc_id``. So few labels are broadcast, and documents without one are not moved."""
    labels = read_table(spark, base, "labels").select("doc_id", label).where(F.col(label).isNotNull())
    if kept is not None:
        labels = labels.where(kept)
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return read_table(spark, base, "documents").select("doc_id", "text", "lang").join(F.broadcast(labels), "doc_id")


def labelled_for_training(spark: SparkSession, base: str) -> DataFrame:
    """Documents with toxicity labels, without the third that is held out for evaluation."""
    return labelled(spark, base, "toxic", ~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is to be toxic, by a model trained on the labelled ones."""
    model = toxicity.train(labelled_for_training(spark, base))
    return toxicity.score(read_table(spark, base, "documents"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Documents with equal text, and which of them stays."""
    return new_index(spark).add(read_table(spark, base, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def secrets_in_text(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and random tokens in documents."""
    found = find_secrets(read_table(spark, base, "documents"))
    return found.select("doc_id", *_counted(F.col("found"), tuple(form[0] for form in FORMS)),
                        _sha256(F.col("found")).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return similar_documents(read_table(spark, base, "documents"), size=4, percent=85)


def labelled_domains(spark: SparkSession, base: str) -> DataFrame:
    """Labelled documents with their domain: language and quality."""
    return labelled(spark, base, "quality").select("text", F.concat("lang", F.when(F.col("quality") == 1, " good").otherwise(" poor")).alias("domain"))


def mixture_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each document should be drawn for the wanted mix of languages and quality."""
    domains = mixing.learn_domains(labelled_domains(spark, base))
    return mixing.mix(read_table(spark, base, "documents"), domains, TARGETS, default_folder())


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings on their four main components, whitened: one row per vector and component."""
    found = whiten(read_table(spark, base, "embeddings"), components=4)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return align(read_table(spark, base, "documents"), default_folder()).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    known = languages.learn(docs.where(~held_out()))
    return languages.identify(docs, known).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
