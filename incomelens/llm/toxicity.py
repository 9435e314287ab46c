"""Toxicity of documents by two Kneser-Ney language models with shared backoff.

One model is learned from toxic texts and one from ordinary texts. Each gives
the probability of a word after its predecessor:

* An absolute discount is taken from every count of a word pair. What it takes
  goes to the word's own probability, for which a word counts once for each
  different word that it follows.
* These counts are discounted in turn, in favour of those of both classes
  together. How much the discounts take is also counted over both classes, so a
  rare word or pair is about as likely in either model and says little.

Toxic texts are mostly ordinary, and the plain difference of both log-likelihoods
by length would hide a few insults. The likelihood ratios of all words are
therefore averaged by a power mean, in which toxic words weigh more. It is
independent of a text's length, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.text import mix, portions, word_hashes
from incomelens.session import discard, scratch_path
from incomelens.sources.tables import read_table

#: Taken from the count of every word pair, and from the number of words that a word follows.
PAIR_DISCOUNT, WORD_DISCOUNT = 8, 2
#: Exponent of the mean over a text's words; 0 would be the plain mean of their log-ratios.
POWER = 2
_BROADCAST_ROWS = 5_000_000
_PORTION = 1 << 22
_GROUP = 1 << 24
_SHARES = 256
_WAITING = 1 << 21
#: Length of the texts split into words at once, which takes many times their room.
_SPLIT = 1 << 19
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words of texts in lower case, the place there of every word, and the number of words of each text."""
    split = pc.split_pattern(pa.array([(t or "").lower().encode("utf-8", "surrogatepass").translate(_WORD_BYTES) for t in texts], pa.binary()), pattern=b" ")
    words = split.values.dictionary_encode()
    # Between two signs stands an empty string, which is no word.
    names, place = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy()
    full = names != b""
    kept = np.flatnonzero(full[place])
    hashes = word_hashes(b" ".join(names[full]))[2].view(np.int64)
    return hashes, (np.cumsum(full, dtype=np.int32) - 1)[place[kept]], np.diff(np.searchsorted(kept, split.offsets.to_numpy()))


def _pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words in order, the places there of every word's predecessor and of the word itself, and the number of words of each text.

    The predecessor at the start of a text is 0, which is among the hashes.
    """
    found = [words_of(texts[a:b]) for a, b in portions([len(t or "") for t in texts], _SPLIT)]
    hashes, place = np.unique(np.concatenate([np.zeros(1, np.int64), *[own for own, _, _ in found]]), return_inverse=True)
    place = place.astype(np.int32)
    first = np.cumsum([1, *[len(own) for own, _, _ in found]])
    word = np.concatenate([np.empty(0, np.int32), *[place[k:][at] for k, (_, at, _) in zip(first, found)]])
    sizes = np.concatenate([np.empty(0, np.int64), *[n for _, _, n in found]])
    before = np.append(place[0], word)[: len(word)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = place[0]
    return hashes, before, word, sizes


def _term(before: np.ndarray | None, word: np.ndarray | None) -> np.ndarray:
    """Key in the model of a word, of a predecessor, or of a pair of both."""
    if before is None:
        return word
    key = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(~key if word is None else key + word.view(np.uint64)).view(np.int64)


def frequent_words(texts: DataFrame, fraction: float = 0.01, most: int = 1000) -> np.ndarray:
    """Hashes of the most frequent words in a sample of texts. They only decide which words are spread over many tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _, word, _ = _pairs(batch.column(0).to_pylist())
            place, n = np.unique(word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[place]), pa.array(n)], ["word", "n"])

    counts = texts.select("text").sample(fraction, seed=1).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r.word for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()], np.int64)


def _sum_pairs(pairs: np.ndarray) -> np.ndarray:
    """Rows word, predecessor and two counts: every pair once, in order, with its counts added up."""
    if not pairs.shape[1]:
        return pairs
    pairs = pairs[:, np.lexsort((pairs[1], pairs[0]))]
    first = np.flatnonzero(np.append(True, (np.diff(pairs[:2]) != 0).any(0)))
    return np.concatenate([pairs[:2, first], np.add.reduceat(pairs[2:], first, axis=1)])


def _pack(pairs: np.ndarray) -> bytes:
    return pa.compress(pairs.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 32 * size, codec="zstd"), np.int64).reshape(4, size)


def count_pairs(texts: DataFrame) -> DataFrame:
    """Rows (before, word, ordinary, toxic): how often a word follows another in the different texts of each class.

    Words are dealt into shares, and all pairs of a word are summed in one of them. Those of
    frequent words are dealt to many shares by predecessor. The pairs that a portion of text
    has for a share travel as one compressed block, less than half as large as single rows.
    """
    frequent = frequent_words(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), np.int64)
            for a, b in portions([len(t) for t in texts], 2 * _PORTION):
                hashes, before, word, sizes = _pairs(texts[a:b])
                pair, at, n = np.unique(word * np.int64(len(hashes)) + before, return_inverse=True, return_counts=True)
                kind = np.bincount(at[np.repeat(toxic[a:b] == 1, sizes)], minlength=len(pair))
                word, before = np.divmod(pair, len(hashes))
                pairs = np.stack([hashes[word], hashes[before], n - kind, kind])
                share = (pairs[0] ^ np.where(np.isin(hashes, frequent)[word], pairs[1] >> 57, 0)) % _SHARES
                order = np.argsort(share, kind="stable")
                shares, first = np.unique(share[order], return_index=True)
                blocks = np.split(pairs[:, order], first[1:], axis=1) if len(first) else []
                yield pa.RecordBatch.from_arrays([pa.array(shares), pa.array([x.shape[1] for x in blocks], pa.int64()), pa.array([_pack(x) for x in blocks], pa.binary())], ["share", "size", "pairs"])

    def add(share: pa.Table) -> pa.Table:
        found, waiting, most = [], 0, _WAITING
        for size, packed in zip(share["size"].to_pylist(), share["pairs"]):
            found.append(_unpack(packed.as_py(), size))
            waiting += size
            if waiting > most:
                found = [_sum_pairs(np.concatenate(found, axis=1))]
                waiting = found[0].shape[1]
                most = max(_WAITING, 2 * waiting)
        word, before, ordinary, toxic = _sum_pairs(np.concatenate(found, axis=1))
        return pa.table({"before": before, "word": word, "ordinary": ordinary, "toxic": toxic})

    blocks = texts.select("text", "toxic").distinct().mapInArrow(count, "share long, size long, pairs binary")
    return blocks.groupBy("share").applyInArrow(add, "before long, word long, ordinary long, toxic long")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The same rows, computed once and kept as Parquet, which takes far less room than a checkpoint."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fit_models(texts: DataFrame) -> DataFrame:
    """Rows (term, ratio) from (text, toxic): all that tells how much likelier a word is in toxic texts.

    The log-ratio of a word is that of its pair with its predecessor, if the
    pair is a term, or else the sum of the predecessor's and the word's own.
    Terms that are not listed have ratio 0. Texts that occur more than once
    count once. Without texts of both classes no term is listed.
    """
    spark = texts.sparkSession
    counted = scratch_path(spark, "word-pairs")
    over = [f"greatest({kind} - {PAIR_DISCOUNT}, 0)" for kind in ("ordinary", "toxic")]
    # One row for the word, one for its predecessor and one for both; sums of what is left after the discount, by class.
    rows = f"""stack(3,
        NULL, word, bigint(ordinary > 0), bigint(toxic > 0), 1L, 0L,
        before, NULL, {over[0]}, {over[1]}, ordinary + toxic, least(ordinary + toxic, {PAIR_DISCOUNT}),
        before, word, {over[0]}, {over[1]}, 0L, 0L) AS (before, word, ordinary, toxic, n, taken)"""
    sums = count_pairs(texts).selectExpr(rows).where("n > 0 OR ordinary + toxic > 0").groupBy("before", "word").agg(*[F.sum(c).alias(c) for c in ("ordinary", "toxic", "n", "taken")])
    sums = _stored(sums, counted)

    words = sums.where("before IS NULL").selectExpr("word", *[f"greatest({k} - {WORD_DISCOUNT}, 0) AS {k}" for k in ("ordinary", "toxic")], "n", f"least(n, {WORD_DISCOUNT}) AS taken", "ordinary > 0 AS in_ordinary", "toxic > 0 AS in_toxic")
    ordinary, toxic, n, taken, *classes = words.agg(*[F.sum(c) for c in ("ordinary", "toxic", "n", "taken")], F.max("in_ordinary"), F.max("in_toxic")).first()
    shared = F.col("n") / (n or 1)
    left = 1 - (taken or 0) / (n or 1)
    words = words.select("word", *[(left * F.col(k) / total + (1 - left) * shared if total else shared).alias(f"{k}_word") for k, total in (("ordinary", ordinary), ("toxic", toxic))])

    # A class without pairs beyond the discount leaves everything to the word's own probability.
    contexts = sums.where("word IS NULL AND ordinary + toxic > 0").selectExpr(
        "before", "1 - taken / n AS left", "ordinary AS ordinary_all", "toxic AS toxic_all", *[f"if({k} > 0, taken / n, 1) AS {k}_rest" for k in ("ordinary", "toxic")]
    )
    found = sums.where("before IS NOT NULL AND word IS NOT NULL").select("before", "word", "ordinary", "toxic").join(contexts, "before").join(words, "word")
    likely = [f"(if({k}_all > 0, left * {k} / {k}_all, 0) + {k}_rest * {k}_word)" for k in ("toxic", "ordinary")]
    none = F.lit(None).cast("long")
    terms = (
        found.selectExpr("before", "word", f"ln({likely[0]} / {likely[1]}) AS ratio")
        .union(contexts.select("before", none, F.log(F.col("toxic_rest") / F.col("ordinary_rest"))))
        .union(words.select(none, "word", F.log(F.col("toxic_word") / F.col("ordinary_word"))))
    )

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (batch.column(i).fill_null(0).to_numpy() for i in (0, 1))
            key = np.where(batch.column(0).is_null(), word, np.where(batch.column(1).is_null(), _term(before, None), _term(before, word)))
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(2)], ["term", "ratio"])

    # A predecessor is listed even at ratio 0, as it announces pairs. Without texts of both classes there is nothing to tell.
    terms = terms.where(F.col("before").isNotNull() | (F.col("ratio") != 0)).where(F.lit(all(classes))).mapInArrow(name, "term long, ratio double")
    ratios = _stored(terms, scratch_path(spark, "word-ratios"))
    discard(spark, counted)
    return ratios


def _evidence(texts: list[str | None], known: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Evidence of each text by the sorted terms ``known``."""

    def look_up(terms: np.ndarray) -> np.ndarray:
        order, at = np.argsort(terms), np.empty(len(terms), np.int64)
        at[order] = np.searchsorted(known, terms[order])  # in order, as searches for close terms read the same memory
        at = np.minimum(at, len(known) - 1)
        return np.where(known[at] == terms, ratio[at], np.nan)

    found = np.zeros(len(texts))
    hashes, before, word, sizes = _pairs(texts)
    if not len(word) or not len(known):
        return found
    own, context = np.nan_to_num(look_up(hashes))[word], look_up(_term(hashes, None))[before]
    total = own + np.nan_to_num(context)
    # Only predecessors that are terms have pairs.
    some = np.flatnonzero(~np.isnan(context))
    pair = look_up(_term(hashes[before[some]], hashes[word[some]]))
    total[some] = np.where(np.isnan(pair), total[some], pair)
    full = sizes > 0
    found[full] = np.log(np.add.reduceat(np.exp(POWER * total), (np.cumsum(sizes) - sizes)[full]) / sizes[full]) / POWER
    return found


def evidence(texts: DataFrame, ratios: DataFrame, broadcast_rows: int = _BROADCAST_ROWS) -> DataFrame:
    """Replace ``text`` by ``evidence``, the logarithm of the power mean of its words' likelihood ratios.

    A text without words has evidence 0. Up to ``broadcast_rows`` terms are sent
    to every task. More are joined to the different terms of each group of
    texts, so that a frequent word travels once per group.
    """
    others = [c for c in texts.columns if c != "text"]
    schema = "".join(f"`{c}` {t}, " for c, t in texts.select(others).dtypes)
    if ratios.count() > broadcast_rows:
        return _joined_evidence(texts.select("text", *others), ratios, schema)
    table = ratios.toArrow()
    known, ratio = table["term"].to_numpy(), table["ratio"].to_numpy()
    order = np.argsort(known)
    known, ratio = known[order], ratio[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            found = [_evidence(texts[a:b], known, ratio) for a, b in portions([len(t or "") for t in texts], _PORTION)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate([np.empty(0), *found]))], [*batch.schema.names[1:], "evidence"])

    return texts.select("text", *others).mapInArrow(run, f"{schema}evidence double")


def _joined_evidence(texts: DataFrame, ratios: DataFrame, schema: str) -> DataFrame:
    """Evidence by a model of any size. Equal rows are scored once, so they cannot fill a group."""
    others = texts.columns[1:]
    groups = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _GROUP + 1
    once = texts.groupBy(*texts.columns).agg(F.count("*").alias("times in all")).withColumn("group of texts", F.pmod(F.xxhash64(*texts.columns), F.lit(groups)))

    def list_terms(group: pa.Table) -> pa.Table:
        texts, found = group["text"].to_pylist(), []
        for a, b in portions([len(t or "") for t in texts], _PORTION):
            hashes, before, word, _ = _pairs(texts[a:b])
            found.append(np.unique(np.concatenate([hashes, _term(hashes, None), _term(hashes[before], hashes[word])])))
        terms = np.unique(np.concatenate(found))
        return pa.table({"group of texts": np.full(len(terms), group["group of texts"][0].as_py()), "term": terms})

    def score(group: pa.Table, terms: pa.Table) -> pa.Table:
        order, texts = np.argsort(terms["term"].to_numpy()), group["text"].to_pylist()
        known, ratio = terms["term"].to_numpy()[order], terms["ratio"].to_numpy()[order]
        found = [_evidence(texts[a:b], known, ratio) for a, b in portions([len(t or "") for t in texts], _PORTION)]
        return group.select([*others, "times in all"]).append_column("evidence", pa.array(np.concatenate([np.empty(0), *found])))

    asked = once.select("group of texts", "text").groupBy("group of texts").applyInArrow(list_terms, "`group of texts` long, term long")
    known = asked.join(ratios, "term").select("group of texts", "term", "ratio")
    scored = once.groupBy("group of texts").cogroup(known.groupBy("group of texts")).applyInArrow(score, f"{schema}`times in all` long, evidence double")
    return scored.withColumn("times in all", F.explode(F.sequence(F.lit(1).cast("long"), "times in all"))).drop("times in all")


def fit_scale(scored: DataFrame) -> tuple[float, float]:
    """Slope and intercept that turn evidence into the log-odds of ``toxic``, by Newton's method on a histogram."""
    bins = scored.groupBy(F.round("evidence", 2).alias("x"), "toxic").count().toPandas()
    x, y, n = bins["x"].to_numpy(float), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float)
    if not len(x):
        return 1.0, 0.0
    design, w, ridge = np.stack([x, np.ones(len(x))], 1), np.zeros(2), np.diag([1.0, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T * (n * p * (1 - p)) @ design + ridge, design.T @ (n * (y - p)) - ridge @ w)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Probability of ``toxic`` for every row of ``docs`` (doc_id, text): rows (doc_id, score).

    ``labelled`` has text and toxic, 0 or 1; rows with null in either are left
    out. Null and empty texts get the score of a text without evidence.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    ratios = fit_models(labelled)
    slope, base = fit_scale(evidence(labelled, ratios))
    found = evidence(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ratios)
    return found.select("doc_id", (1 / (1 + F.exp(-(F.col("evidence") * slope + base)))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five labelled ones; the fifth is marked as held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    if labels.count() <= _BROADCAST_ROWS:
        labels = F.broadcast(labels)
    scored = score_toxicity(docs, docs.where(~held_out).join(labels, "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
