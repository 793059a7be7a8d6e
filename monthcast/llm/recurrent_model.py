"""A gated recurrent language model for whole documents.

Words are the tokens, with one end token per document.  All words above a least
count make up the vocabulary, which grows with the corpus.  It is split into
classes, small ones for common words: the network predicts a word's class and
then the word within it.  Other words are predicted as "rare" and told apart by
their smoothed counts, so the score is a probability over all texts.

Training is data-parallel and reads every training document once: in each round
all partitions run truncated backpropagation over their part of the round's
documents, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.storage import stored
from monthcast.llm.words import blocks, split_words, text_bytes

#: A word is in the vocabulary if it occurs at least (root of the number of tokens) / KNOWN times: often enough
#: to learn from, and the vocabulary grows with the corpus while its weights still fit a task.
KNOWN = 24
END, RARE = 0, 1
EMBEDDING, HIDDEN = 16, 16
#: Words over which an error is carried back, and parallel lanes of training text; short texts get fewer lanes,
#: so that the weights still change STEPS times.
WINDOW, LANES, STEPS = 16, 512, 64
#: Rows of a softmax worked on at once, so that they stay in the processor's cache.
ROWS = 1024
RATE = 0.01
#: Averaging rounds; each learns from other documents, and all together from every one.
ROUNDS = 3
#: Words that make up at least one in FREQUENT tokens, and all in the vocabulary, are looked up in memory.
FREQUENT = 1 << 20
#: Words whose counts a task adds up before it passes them on, and texts' words scored side by side.
HELD_WORDS, TOGETHER = 1_000_000, 4_000_000

Weights = dict[str, np.ndarray]


def hashed_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: index of the first, word hashes, and the texts' bounds in them."""
    data, bounds = text_bytes(column)
    for i, j in blocks(bounds):
        words = split_words(data, bounds[i:j + 1])
        yield i, words.hashes().view(np.int64), words.first


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by its hash) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

        size = 0
        for batch in batches:
            for _, hashes, _ in hashed_texts(batch.column(0)):
                held.append(np.unique(hashes, return_counts=True))
                size += len(held[-1][0])
                if size > 2 * HELD_WORDS:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > HELD_WORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=["word", "n"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def first_weights(frequency: np.ndarray, seed: int = 5) -> Weights:
    """Small random weights; the biases alone give each word its frequency.

    Not learned are "starts": the first word of each class.  Words come in falling
    order of frequency, and a class is about as large as makes the work for a word,
    over all classes and the words of its own, smallest on average.
    """
    rng = np.random.default_rng(seed)
    share = (frequency + 0.5) / (frequency + 0.5).sum()
    starts = np.unique(np.floor(np.cumsum(np.sqrt(share))), return_index=True)[1]
    classes = np.add.reduceat(share, starts)
    near_zero = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {
        "starts": starts, "embed": near_zero(len(share), EMBEDDING), "enter": near_zero(EMBEDDING, 3 * HIDDEN),
        "recur": near_zero(HIDDEN, 3 * HIDDEN), "gate": np.zeros(3 * HIDDEN, np.float32),
        "to_class": np.zeros((HIDDEN, len(starts)), np.float32), "class": np.log(classes).astype(np.float32),
        "to_word": np.zeros((len(share), HIDDEN), np.float32), "word": np.log(share).astype(np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _entering(weights: Weights, words: np.ndarray) -> np.ndarray:
    """What each word adds to the gates; as in all arrays below, units come first, so that they lie together."""
    return weights["enter"].T @ weights["embed"][words].T + weights["gate"][:, None]


def _advance(weights: Weights, entering: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One gated step: the new state, and what its gradient needs."""
    turned = weights["recur"].T @ state
    gates = _sigmoid(entering[:2 * HIDDEN] + turned[:2 * HIDDEN])
    update, reset = gates[:HIDDEN], gates[HIDDEN:]
    fresh = np.tanh(entering[2 * HIDDEN:] + reset * turned[2 * HIDDEN:])
    return fresh + update * (state - fresh), update, reset, fresh, turned[2 * HIDDEN:]


def _chosen(x: np.ndarray, chosen: np.ndarray, learning: bool) -> np.ndarray:
    """Log softmax of each column of ``x`` at ``chosen``; when learning, ``x`` becomes the loss's gradient."""
    columns = np.arange(x.shape[1])
    x -= x.max(axis=0)
    out = x[chosen, columns]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if learning:
        x /= total
        x[chosen, columns] -= 1
    return out - np.log(total)


def _log_probabilities(weights: Weights, states: np.ndarray, words: np.ndarray, back: Weights | None = None) -> np.ndarray:
    """Natural log probability of ``words`` after ``states``.

    With ``back``, the loss's gradients are put there, "states" among them.
    """
    starts, learning = weights["starts"], back is not None
    group = np.searchsorted(starts, words, side="right") - 1
    order = np.argsort(group.astype(np.int16), kind="stable")
    group, words, states = group[order], words[order], states[:, order]
    found = np.empty(len(words), dtype=np.float32)
    if learning:
        back |= {k: np.zeros_like(weights[k]) for k in ("to_class", "class", "to_word", "word")}
        to_states = np.empty_like(states)
    for i in range(0, len(words), ROWS):
        part = slice(i, i + ROWS)
        x = weights["to_class"].T @ states[:, part] + weights["class"][:, None]
        found[part] = _chosen(x, group[part], learning)
        if learning:
            back["to_class"] += states[:, part] @ x.T
            back["class"] += x.sum(axis=1)
            to_states[:, part] = weights["to_class"] @ x
    ends = np.searchsorted(group, np.arange(len(starts) + 1))
    for c, (a, b) in enumerate(zip(starts, [*starts[1:], len(weights["word"])], strict=True)):
        for i in range(ends[c], ends[c + 1], ROWS) if b - a > 1 else ():
            part = slice(i, min(i + ROWS, ends[c + 1]))
            x = weights["to_word"][a:b] @ states[:, part] + weights["word"][a:b, None]
            found[part] += _chosen(x, words[part] - a, learning)
            if learning:
                back["to_word"][a:b] += x @ states[:, part].T
                back["word"][a:b] += x.sum(axis=1)
                to_states[:, part] += weights["to_word"][a:b].T @ x
    out = np.empty_like(found)
    out[order] = found
    if learning:
        back["states"] = np.empty_like(states)
        back["states"][:, order] = to_states
    return out


def window_gradients(weights: Weights, previous: np.ndarray, words: np.ndarray,
                     state: np.ndarray) -> tuple[float, Weights, np.ndarray]:
    """Loss and gradients of one window (step, lane), and the state (lane, unit) after it.

    ``previous`` holds the word before each of ``words``; after an end token the
    state starts anew.
    """
    steps, lanes = words.shape
    entering = _entering(weights, previous.ravel()).reshape(-1, steps, lanes)
    goes_on = (previous != END).astype(np.float32)
    before, states = (np.empty((HIDDEN, steps, lanes), dtype=np.float32) for _ in range(2))
    kept = []
    state = np.ascontiguousarray(state.T)
    for t in range(steps):
        before[:, t] = state * goes_on[t]
        state, *inner = _advance(weights, entering[:, t], before[:, t])
        states[:, t] = state
        kept.append(inner)
    back: Weights = {}
    loss = -_log_probabilities(weights, states.reshape(HIDDEN, -1), words.ravel(), back).sum()
    to_states = back.pop("states").reshape(states.shape)
    to_entering, to_turned = np.empty_like(entering), np.empty_like(entering)
    carried = np.zeros((HIDDEN, lanes), dtype=np.float32)
    for t in reversed(range(steps)):
        update, reset, fresh, turned = kept[t]
        total = to_states[:, t] + carried
        to_fresh = total * (1 - update) * (1 - fresh * fresh)
        to_entering[:HIDDEN, t] = total * (before[:, t] - fresh) * update * (1 - update)
        to_entering[HIDDEN:2 * HIDDEN, t] = to_fresh * turned * reset * (1 - reset)
        to_entering[2 * HIDDEN:, t] = to_fresh
        to_turned[:2 * HIDDEN, t] = to_entering[:2 * HIDDEN, t]
        to_turned[2 * HIDDEN:, t] = to_fresh * reset
        carried = (total * update + weights["recur"] @ to_turned[:, t]) * goes_on[t]
    back["recur"] = before.reshape(HIDDEN, -1) @ to_turned.reshape(3 * HIDDEN, -1).T
    flat = to_entering.reshape(3 * HIDDEN, -1)
    back["gate"] = flat.sum(axis=1)
    back["enter"] = weights["embed"][previous.ravel()].T @ flat.T
    order = np.argsort(previous, axis=None, kind="stable")
    met, first = np.unique(previous.ravel()[order], return_index=True)
    back["embed"] = np.zeros_like(weights["embed"])
    back["embed"][met] = np.add.reduceat((flat.T @ weights["enter"].T)[order], first)
    return float(loss), back, np.ascontiguousarray(state.T)


def learn(weights: Weights, stream: np.ndarray) -> Weights:
    """Run truncated backpropagation (Adam) over one partition's words, read in parallel lanes."""
    weights = {k: v.copy() for k, v in weights.items()}
    lanes = max(1, min(LANES, len(stream) // (STEPS * WINDOW)))
    length = len(stream) // lanes
    words = stream[:lanes * length].reshape(lanes, length).T
    previous = np.vstack([np.full((1, lanes), END), words[:-1]])
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    state = np.zeros((lanes, HIDDEN), dtype=np.float32)
    for turn, t in enumerate(range(0, length, WINDOW), 1):
        part = words[t:t + WINDOW]
        _, back, state = window_gradients(weights, previous[t:t + WINDOW], part, state)
        for k, gradient in back.items():
            gradient /= part.size
            mean[k] *= 0.9
            mean[k] += 0.1 * gradient
            square[k] *= 0.99
            square[k] += 0.01 * gradient * gradient
            size = np.sqrt(square[k])
            size += 1e-6
            weights[k] -= RATE * math.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn) * mean[k] / size
    return weights


def _packed(weights: Weights) -> bytes:
    return np.concatenate([weights[k].ravel() for k in sorted(weights) if k != "starts"]).astype(np.float32).tobytes()


def _unpacked(data: np.ndarray, like: Weights) -> Weights:
    out, at = {"starts": like["starts"]}, 0
    for k in sorted(like.keys() - {"starts"}):
        out[k] = data[at:at + like[k].size].reshape(like[k].shape).astype(np.float32)
        at += like[k].size
    return out


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the mean of all weights, each by the words it has learned from."""
    total, words = None, 0
    for batch in batches:
        for row in batch.to_pylist():
            own = np.frombuffer(row["weights"], dtype=np.float32) * np.float64(row["words"])
            total, words = own if total is None else total + own, words + row["words"]
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([(total / words).astype(np.float32).tobytes()], pa.binary()), pa.array([words])], names=["weights", "words"])


def _look_up(hashes: np.ndarray, words: np.ndarray, values: np.ndarray, missing: int) -> np.ndarray:
    """The value of each hash; ``words`` are sorted."""
    if not len(words):
        return np.full(len(hashes), missing, dtype=values.dtype)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, values[at], missing)


def trained(docs: DataFrame, weights: Weights, known: np.ndarray, numbers: np.ndarray) -> Weights:
    """Fit the network to all documents, each in one round; ``known`` maps sorted word hashes to vocabulary ``numbers``."""
    context = docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = context.broadcast((weights, known, numbers))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, known, numbers = shared.value
            weights, total, waiting = start, 0, []

            def run(waiting: list[np.ndarray], weights: Weights) -> Weights:
                return learn(weights, np.concatenate(waiting))

            for batch in batches:
                for _, hashes, bounds in hashed_texts(batch.column(0)):
                    words = _look_up(hashes, known, numbers, RARE)
                    waiting.append(np.insert(words, bounds[1:], END))
                    total += len(waiting[-1])
                if sum(map(len, waiting)) > TOGETHER:
                    weights, waiting = run(waiting, weights), []
            if waiting:
                weights = run(waiting, weights)
            if total:
                yield pa.RecordBatch.from_arrays([pa.array([_packed(weights)], pa.binary()), pa.array([total])],
                                                 names=["weights", "words"])

        mine = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(ROUNDS)) == turn)
        schema = "weights binary, words long"
        own = mine.select("text").mapInArrow(fit, schema)
        # Means of a few groups of partitions reach the driver, however many partitions there are.
        means = own.repartition(16).mapInArrow(_averaged, schema).toArrow()
        for batch in _averaged(iter(means.to_batches())):
            weights = _unpacked(np.frombuffer(batch.column(0)[0].as_py(), dtype=np.float32), weights)
    return weights


def state_scores(weights: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text's vocabulary numbers, its end included; the state runs through the whole text."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    scores = np.zeros(len(texts))
    state = np.zeros((HIDDEN, len(texts)), dtype=np.float32)
    last = np.full(len(texts), END)
    for t in range(0, int(lengths.max(initial=0)), WINDOW):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        words = np.full((WINDOW, live), END)
        inside = np.zeros((WINDOW, live), dtype=bool)
        for lane in range(live):
            part = texts[order[lane]][t:t + WINDOW]
            words[:len(part), lane], inside[:len(part), lane] = part, True
        states = np.empty((HIDDEN, WINDOW, live), dtype=np.float32)
        now = state[:, :live]
        before = last[:live]
        for step in range(WINDOW):
            now = _advance(weights, _entering(weights, before), now)[0]
            states[:, step], before = now, words[step]
        state, last = now, before
        found = _log_probabilities(weights, states[:, inside], words[inside])
        scores[:live] += np.bincount(np.nonzero(inside)[1], found, minlength=live)
    out = np.empty(len(texts))
    out[order] = scores / np.log(10)
    return out


def document_scores(docs: DataFrame, learn_from: str) -> DataFrame:
    """Score whole documents with a model learned from those where the column ``learn_from`` is true.

    Returns per row ``doc_id``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (log10 probability from smoothed
    word counts) and ``score`` (from the recurrent model).  Words are runs
    without white space, A-Z as a-z.  A null or empty text has the end token
    alone.  ``doc_id`` must be unique; rows without one have no result and teach
    nothing.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.col(learn_from).alias("learn"))
    training = docs.where("learn")
    counts = stored(word_counts(training), "counts")
    ends = training.count()
    sums = counts.agg(F.sum("n"), F.count("*")).first()
    total, distinct = (sums[0] or 0) + ends, sums[1] + (ends > 0)

    least = math.sqrt(total) / KNOWN
    held = min(total / FREQUENT, least)
    often = counts.where(F.col("n") >= held).toArrow()
    words, n = often["word"].to_numpy(), often["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.lexsort((words, -n))[:int((n >= least).sum())]
    numbers = np.full(len(words), RARE)
    numbers[top] = np.arange(2, 2 + len(top))
    rare_tokens, rare_words = total - ends - int(n[top].sum()), distinct - (ends > 0) - len(top)
    frequency = np.concatenate([[ends, rare_tokens], n[top]])
    by_hash = np.sort(top)
    weights = trained(training, first_weights(frequency), words[by_hash], numbers[by_hash])
    shared = docs.sparkSession.sparkContext.broadcast((weights, words, n, numbers))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words, n, numbers = shared.value
        logs = np.append(np.log10(n + 1.0), 0.0)
        numbers = np.append(numbers, RARE)
        rows: list[pd.DataFrame] = []
        texts: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            out = pd.concat(rows, ignore_index=True)
            out["state_log"] = state_scores(weights, texts)
            return pa.RecordBatch.from_pandas(out, preserve_index=False)

        waiting = 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, hashes, bounds in hashed_texts(batch.column(1)):
                place = _look_up(hashes, words, np.arange(len(words)), len(words))
                own = numbers[place]
                rare, met = own == RARE, place < len(words)
                add = lambda values, bounds=bounds: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
                rows.append(pd.DataFrame({
                    "doc_id": ids[i:i + len(bounds) - 1], "words": np.diff(bounds), "met": add(met.astype(np.int64)),
                    "logs": add(logs[place]), "rare": add(rare.astype(np.int64)), "rare_logs": add(np.where(rare, logs[place], 0))}))
                texts += [np.append(own[a:b], END) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                waiting += len(own)
                if waiting > TOGETHER:
                    yield flush()
                    rows, texts, waiting = [], [], 0
        if rows:
            yield flush()

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, words, _, _ = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, hashes, bounds in hashed_texts(batch.column(1)):
                away = _look_up(hashes, words, np.ones(len(words), dtype=np.int64), 0) == 0
                owner = np.repeat(ids[i:i + len(bounds) - 1], np.diff(bounds))[away]
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(hashes[away])], names=["doc_id", "word"])

    # Words too rare to look up in memory meet their counts in a join; none of them is a hot key.
    rest = (docs.select("doc_id", "text").mapInArrow(others, "doc_id long, word long")
            .join(counts.where(F.col("n") < held), "word")
            .groupBy("doc_id").agg(F.count("*").alias("rest"), F.sum(F.log10(F.col("n") + 1)).alias("rest_logs")))
    scored = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, words long, met long, logs double, rare long, rare_logs double, state_log double")
    tokens = F.col("words") + 1
    rest_logs = F.coalesce("rest_logs", F.lit(0.0))
    return scored.join(rest, "doc_id", "left").select(
        "doc_id", tokens.alias("n_tokens"),
        (F.col("met") + F.coalesce("rest", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rest_logs + F.lit(float(np.log10(ends + 1))) - tokens * F.lit(float(np.log10(total + distinct + 1)))
         ).alias("base_score"),
        (F.col("state_log") + F.col("rare_logs") + rest_logs
         - F.col("rare") * F.lit(float(np.log10(rare_tokens + rare_words + 1)))).alias("score"))
