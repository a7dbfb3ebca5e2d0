"""Token counts of whole texts for a SentencePiece model, without making token ids.

A piece never spans a space or a line end, so a text's count is the sum over its
pre-tokens (a run of spaces with the word behind it, or one line end). Every distinct
pre-token is counted once by the model library. The commonest ones, a bounded table, are
looked up where the texts are read; the rest are joined, so no word's rows meet in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import pieces
from matchday.llm.tables import materialize

# Rows of the pre-token table that every executor holds: some 20 MB, whatever the corpus.
COMMON_PRETOKENS = 200_000
MAX_TOKENS = 4096
_CHUNK = re.compile(r" *[^ \n]+| +|\n")


def pretokens(text: str | None) -> list[str]:
    """Cut a text where no piece can reach across; the model's leading space is added."""
    return _CHUNK.findall(" " + text.replace("▁", " ")) if text else []


def piece_counter(model_path: str):
    """A function from pre-tokens to their numbers of pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def count(tokens: list[str]) -> list[int]:
        # The model puts a space before every input. Pre-tokens that have none follow a
        # line end, so they are encoded behind one, and those two pieces are taken off.
        spaced = [t[0] == " " for t in tokens]
        ids = model.encode([t[1:] if s and len(t) > 1 else "\n" + t for t, s in zip(tokens, spaced)],
                           num_threads=1)
        return [len(i) - (0 if s and len(t) > 1 else 2) for t, s, i in zip(tokens, spaced, ids)]
    return count


def pretoken_table(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Every distinct pre-token with its frequency ``n`` and its ``pieces``."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in pieces(batches, text):
            for t in batch.column(text).to_pylist():
                found.update(pretokens(t))
            if len(found) > 300_000:
                yield pa.record_batch([list(found), list(found.values())], ["pretoken", "n"])
                found.clear()
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                              ["pretoken", "n"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(model_path)
        for batch in batches:
            made = count(batch.column("pretoken").to_pylist())
            yield pa.record_batch([*batch.columns, pa.array(made, pa.int64())], ["pretoken", "n", "pieces"])

    return (docs.select(text).mapInArrow(tally, "pretoken string, n long")
            .groupBy("pretoken").agg(F.sum("n").alias("n"))
            .mapInArrow(measure, "pretoken string, n long, pieces long"))


def commonest(table: DataFrame, most: int) -> DataFrame:
    """The pre-tokens above the lowest frequency that at most ``most`` of them exceed.

    Frequencies are counted in steps of a sixteenth of a doubling, a thousand rows at most
    whatever the corpus, so no task sorts or gathers the table.
    """
    step = F.floor(F.log2("n") * 16)
    taken, lowest = 0, None
    for row in sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row.step
    return table.where(step >= lowest if lowest is not None else F.lit(False))


def token_counts(docs: DataFrame, model_path: str, max_tokens: int = MAX_TOKENS,
                 common: int = COMMON_PRETOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document.

    A null or empty text has 0 bytes and 0 tokens. Every input row gives one row, repeated
    and null ids included. Other columns are ignored.
    """
    spark = docs.sparkSession
    table = materialize(pretoken_table(docs, model_path), "pretokens")
    top = commonest(table, common).select("pretoken", "pieces").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = known.value
        for batch in pieces(batches):
            sums, rare = [], []
            for t in batch.column("text").to_pylist():
                words = Counter(pretokens(t))
                other = [(w, n) for w, n in words.items() if w not in look]
                sums.append(sum(look[w] * n for w, n in words.items() if w in look))
                rare.append(other)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("w", pa.string()), ("n", pa.int64())])))],
                ["doc_id", "row", "n_bytes", "known", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    per_doc = read.mapInArrow(
        count, f"doc_id {id_type}, row long, n_bytes long, known long, rare array<struct<w:string,n:long>>")
    # Each document also gives one row without a word. Its key is unlike any pre-token
    # and differs by document, so these rows spread over all tasks.
    own = F.struct(F.concat(F.lit("\n\n"), F.col("row").cast("string")).alias("w"),
                   F.lit(0).cast("long").alias("n"))
    rows = (per_doc.select("doc_id", "row", "n_bytes", "known", F.explode(F.concat(F.array(own), "rare")).alias("r"))
            .select("doc_id", "row", "n_bytes", F.col("r.w").alias("pretoken"), F.col("r.n").alias("times"),
                    F.when(F.col("r.n") == 0, F.col("known")).alias("known")))
    return (rows.join(table.select("pretoken", "pieces"), "pretoken", "left")
            .groupBy("doc_id", "row")
            .agg(F.max("n_bytes").alias("n_bytes"), F.max("known").alias("known"),
                 F.sum(F.col("times") * F.coalesce("pieces", F.lit(0))).alias("rest"))
            .select("doc_id", "n_bytes",
                    (F.col("known") + F.col("rest")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
