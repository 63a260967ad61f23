"""Language identification: averaged subword embeddings under a linear softmax.

A text is the average of the embeddings of its subwords (runs of two to four bytes
inside and around words, hashed into a fixed number of buckets), and a linear layer
turns that average into one score per language. The model is fitted with stochastic
gradient descent in numpy on a bounded sample. Since averaging and the linear layer
commute, prediction needs one table lookup per subword, done for whole Arrow
batches at once.

Whether a text is in any of the languages at all is told by how common its subwords are
in the language that uses each most, so texts that mix languages are as familiar as
others, while other languages and random letters are not.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.functions.batches import batch_slices
from cinecrawl.llm.common import sample_per_class

UNDETERMINED = "und"
BUCKETS = 1 << 16
GRAM_SIZES = (2, 3, 4)
CHUNK_BYTES = 1 << 18
# Short texts count as if they had so many more subwords of usual familiarity.
USUAL_SUBWORDS = 30

# Letters as themselves (A-Z lowered, bytes of other scripts kept), all else as a space.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's score per language, ``familiar`` how common it is in any of them.

    ``usual`` is the mean familiarity of texts in these languages, ``threshold`` the least accepted one.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray
    usual: float
    threshold: float


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """The bucket of the subword starting at each byte, for each subword size; bucket 0 for white space.

    ``data`` is UTF-8; the array for size n is n - 1 shorter than ``data``.
    """
    folded = _FOLD[data]
    found = []
    for size in GRAM_SIZES:
        count = max(len(folded) - size + 1, 0)
        code = np.zeros(count, dtype=np.uint32)
        for k in range(size):
            code = (code << np.uint32(8)) | folded[k : k + count]
        bucket = ((code * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(16)) % np.uint32(BUCKETS - 1) + 1
        blank = (code >> np.uint32(8 * (size - 2))) == 0x2020
        found.append(np.where(blank, 0, bucket).astype(np.int32))
    return found


def _pieces(offsets: np.ndarray):
    """Runs of whole texts of about CHUNK_BYTES; a longer text is cut where subwords overlap the cut."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = max(int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1, first + 1)
        start, end = int(offsets[first]), int(offsets[last])
        if end - start <= CHUNK_BYTES:
            yield first, last, start, end
        else:
            for at in range(start, end, CHUNK_BYTES):
                yield first, last, at, min(at + CHUNK_BYTES + max(GRAM_SIZES) - 1, end)
        first = last


def subword_sums(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``table`` over the subwords of texts lying one after another in ``data``, and their number."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    counts = np.zeros(len(offsets) - 1)
    for first, last, start, end in _pieces(offsets):
        bounds = np.clip(offsets[first : last + 1], start, end) - start
        for size, buckets in zip(GRAM_SIZES, subwords(data[start:end])):
            if last - first == 1 and end < offsets[last]:
                buckets = buckets[:CHUNK_BYTES]  # the next piece starts with the rest
            # Subwords that would reach into the next text are left out.
            upto = np.maximum(np.minimum(bounds[1:] - size + 1, len(buckets)), bounds[:-1])
            full = np.flatnonzero(upto > bounds[:-1])
            if not len(full):
                continue
            edges = np.stack([bounds[:-1][full], upto[full]], axis=1).ravel()
            padded = np.append(buckets, 0)
            sums[first + full] += np.add.reduceat(table[padded], edges, axis=0)[::2]
            counts[first + full] += np.add.reduceat((padded > 0).astype(np.int32), edges)[::2]
    return sums, counts


def judged_texts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language scores (texts x languages) and familiarity of texts lying one after another in ``data``."""
    sums, counts = subword_sums(np.column_stack([model.table, model.familiar]), data, offsets)
    scores = sums[:, :-1] / np.maximum(counts, 1)[:, None] + model.bias
    return scores, steadied(sums[:, -1], counts, model.usual)


def text_scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Language scores (texts x languages) of texts lying one after another in ``data``."""
    return judged_texts(model, data, offsets)[0]


def steadied(sums: np.ndarray, counts: np.ndarray, usual: float) -> np.ndarray:
    return (sums + USUAL_SUBWORDS * usual) / (counts + USUAL_SUBWORDS)


def probabilities(scores: np.ndarray, temperature: float) -> np.ndarray:
    scaled = scores / temperature
    scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)


def _examples(texts: list[str], labels: list[int], rng, windows: int):
    """Random stretches of 1 to 40 words of each text."""
    cut, of = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        for _ in range(windows):
            length = int(rng.integers(1, 41))
            at = int(rng.integers(0, max(len(words) - length, 0) + 1))
            cut.append(" " + " ".join(words[at : at + length]) + " ")
            of.append(label)
    return cut, np.array(of, dtype=np.int64)


def _packed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode("utf-8", "replace") for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)])


def _shuffled(text: str, rng) -> str:
    """The text with the letters of all its words dealt anew."""
    letters = iter(rng.permutation([c for c in text if not c.isspace()]))
    return "".join(c if c.isspace() else next(letters) for c in text)


def fit_familiarity(
    train: list[tuple[str, int]], held: list[tuple[str, int]], languages: int, false_rejections: float, rng
) -> tuple[np.ndarray, float, float]:
    """How common each subword is in the language that uses it most, the usual mean of that, and the threshold.

    The threshold separates ``held`` texts, stretches of them and mixes of two from the
    same texts with shuffled letters and from texts whose language is taken out. It lies
    midway if a line can be drawn, else where ``false_rejections`` of the former fall below.
    """
    seen = np.zeros((languages, BUCKETS))
    for text, label in train:
        found = np.concatenate(subwords(_packed([f" {text} "])[0]))
        seen[label] += np.bincount(found, minlength=BUCKETS)
    seen[:, 0] = 0
    rates = np.log(seen / np.maximum(seen.sum(axis=1, keepdims=True), 1) + 1e-6)

    def column(of: np.ndarray) -> np.ndarray:
        made = of.max(axis=0).astype(np.float32)
        made[0] = 0
        return made

    familiar = column(rates)
    whole = [text for text, _ in held]
    sums, counts = subword_sums(familiar[:, None], *_packed(whole))
    if not counts.sum():
        return familiar, 0.0, -np.inf
    usual = float(sums.sum() / counts.sum())

    def judged(texts: list[str], by: np.ndarray) -> np.ndarray:
        sums, counts = subword_sums(by[:, None], *_packed(texts))
        return steadied(sums[:, 0], counts, usual)[counts > 0]

    stretches, _ = _examples(whole, [0] * len(whole), rng, 5)
    mixed = [f"{a[: len(a) // 2]} {b[len(b) // 2 :]}" for a, b in zip(whole, rng.permutation(np.array(whole, dtype=object)))]
    wanted = judged(whole + stretches + mixed, familiar)
    strange = [judged([_shuffled(text, rng) for text in whole if len(text) >= 200], familiar)]
    for label in range(languages if languages > 1 else 0):
        own = [text for text, of in held if of == label and len(text) >= 200]
        strange.append(judged(own, column(np.delete(rates, label, axis=0))))
    least, most = float(np.quantile(wanted, false_rejections)), np.concatenate(strange)
    most = float(np.quantile(most, 0.99)) if len(most) else least
    return familiar, usual, (least + most) / 2 if most < least else least


def fit_language_model(
    texts: list[str], labels: list[str], dimensions: int = 8, epochs: int = 6, windows: int = 5,
    false_rejections: float = 0.0005, seed: int = 5,
) -> LanguageModel:
    """Fit on labelled texts; a fifth of them set the temperature and the rejection threshold.

    See ``fit_familiarity`` for the threshold and ``false_rejections``.
    """
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    code = {name: k for k, name in enumerate(languages)}
    order = rng.permutation(len(texts))
    held = order[: max(len(texts) // 5, 1)]
    train = order[len(held) :] if len(order) > len(held) else order
    familiarity = fit_familiarity(
        [(texts[i], code[labels[i]]) for i in train], [(texts[i], code[labels[i]]) for i in held],
        max(len(languages), 1), false_rejections, np.random.default_rng(seed),
    )
    if len(languages) < 2:
        empty = np.zeros((BUCKETS, max(len(languages), 1)), dtype=np.float32)
        return LanguageModel(languages or (UNDETERMINED,), empty, np.zeros(empty.shape[1]), 1.0, *familiarity)

    cut, of = _examples([texts[i] for i in train], [code[labels[i]] for i in train], rng, windows)
    grams = []
    for text in cut:
        found = np.concatenate(subwords(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)))
        grams.append(found[found > 0])
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    linear = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    usable = np.array([k for k, g in enumerate(grams) if len(g)])
    cells, batch, steps = np.arange(dimensions), 32, 0
    total = epochs * (len(usable) // batch + 1)
    for _ in range(epochs):
        for at in range(0, len(usable), batch):
            picked = usable[at : at + batch]
            rate = 0.5 * (1 - steps / total)
            steps += 1
            lengths = np.array([len(grams[k]) for k in picked])
            ids = np.concatenate([grams[k] for k in picked])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            hidden = np.add.reduceat(embeddings[ids], starts, axis=0) / lengths[:, None]
            error = probabilities(hidden @ linear + bias, 1.0)
            error[np.arange(len(picked)), of[picked]] -= 1
            back = (error @ linear.T).astype(np.float32)
            linear -= rate * (hidden.T @ error / len(picked)).astype(np.float32)
            bias -= rate * error.mean(axis=0).astype(np.float32)
            # Each subword moves by its share of the text's step, scaled up since it is seen rarely.
            step = np.repeat(-rate * 20 * back / lengths[:, None], lengths, axis=0).astype(np.float32)
            np.add.at(embeddings.reshape(-1), (ids[:, None] * dimensions + cells).ravel(), step.ravel())
        usable = rng.permutation(usable)

    table = (embeddings @ linear).astype(np.float32)
    table[0] = 0
    model = LanguageModel(languages, table, bias.astype(np.float64), 1.0, *familiarity)
    cut, of = _examples([texts[i] for i in held], [code[labels[i]] for i in held], rng, windows)
    scores = text_scores(model, *_packed(cut))
    right = np.arange(len(of)), of
    losses = {t: -np.log(probabilities(scores, t)[right] + 1e-12).mean() for t in np.geomspace(0.02, 4, 40)}
    temperature = float(min(losses, key=losses.get))
    return replace(model, temperature=temperature)


def learn_languages(labelled: DataFrame, per_language: int = 500, longest: int = 20_000, **options) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language in ``labelled`` (``doc_id, text, lang``).

    Texts over ``longest`` characters are left out of the sample, so that what reaches
    the driver is bounded.
    """
    usable = labelled.where(F.length("text").between(1, longest)).select("doc_id", "text", "lang")
    sample = sample_per_class(usable, "doc_id", "lang", per_language)
    return fit_language_model([r["text"] for r in sample], [r["lang"] for r in sample], **options)


PREDICTION = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
])


def _predicted(model: LanguageModel, texts: pa.Array, has_letter: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    scores, familiarity = judged_texts(model, data, offsets)
    sure = probabilities(scores, model.temperature)
    lettered = has_letter.to_numpy(zero_copy_only=False)
    best, score = sure.argmax(axis=1), np.where(lettered, sure.max(axis=1), 0.0)
    names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNDETERMINED)
    return pa.array(names, pa.string()), score, lettered & (familiarity >= model.threshold)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``, from its whole text.

    A text that is NULL or has no letter is ``und`` with score 0 and not accepted. Other
    texts get the likeliest language and its calibrated probability, and are accepted if
    they are familiar enough to be in any of the model's languages. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, column=1):
                names, score, accepted = _predicted(shared.value, part.column(1), part.column(2))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), names, pa.array(score), pa.array(accepted)],
                    names=["doc_id", "lang_pred", "score", "accepted"],
                )

    schema = T.StructType([docs.select("doc_id").schema[0], *PREDICTION.fields])
    return docs.select("doc_id", "text", lettered.alias("has_letter")).mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, all columns as they were.

    Each text goes to the Python workers once, inside its row, and is judged a few MB at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")
    lettered = F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), lettered.alias("has_letter"))

    def run(batches):
        for batch in batches:
            whole = pa.RecordBatch.from_arrays([*batch.columns, batch.column(0).field(text)], names=["row", "has_letter", "text"])
            for part in batch_slices(whole, column=2):
                _, _, accepted = _predicted(shared.value, part.column(2), part.column(1))
                yield part.select(["row"]).filter(pa.array(accepted))

    return packed.mapInArrow(run, packed.select("row").schema).select("row.*")
