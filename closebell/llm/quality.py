"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score for "good" is a weighted sum of its own features and
those of the previous and next lines, and a pairwise coupling rewards adjacent lines with the same label
(Lafferty et al., 2001). Forward-backward gives each line's marginal probability of being good, and the
document score is the mean of these, weighted by line length. The features use no word lists, so one
model works for all languages with whitespace-delimited words.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Uppercase letters, digits, sentence punctuation and other symbols. Each yields a per-line ratio feature.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{N}", r"[.,;:]", r"[^\p{L}\p{M}\p{N}\s.,;:]"]
N_MEASURES = 10 + len(CHARACTER_CLASSES)
LINES_PER_TRAINING_CHAIN = 64
LINES_PER_SEGMENT = 512
BYTES_PER_SLICE = 2 << 20


@dataclass(frozen=True)
class LineModel:
    """CRF feature weights for the previous, current and next line (one column each), plus the coupling."""

    weights: np.ndarray
    coupling: float


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, the line lengths and the offsets delimiting each text's lines."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    n_chars = pc.utf8_length(lines).to_numpy()

    words_per_line = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(lines))
    words = words_per_line.flatten().dictionary_encode()
    line_idx = words_per_line.value_parent_indices().to_numpy()
    codes = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[codes]
    n_words = np.bincount(line_idx, word_lengths > 0)
    n_distinct = np.bincount(
        np.unique(line_idx << 32 | codes, return_counts=True)[0] >> 32
    )
    repeats_prev_word = np.append(
        False, (codes[1:] == codes[:-1]) & (line_idx[1:] == line_idx[:-1])
    )

    line_keys = lines_per_text.value_parent_indices().to_numpy() << 32
    line_keys |= lines.dictionary_encode().indices.to_numpy()
    _, key_idx, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    # The constants in the denominators smooth the ratios for very short lines.
    features = [
        np.log1p(n_chars) / 8,
        np.log1p(n_chars / (n_words + 1)) / 2,
        n_words == 0,
        np.bincount(line_idx, word_lengths <= 3) / (n_words + 2),
        np.bincount(line_idx, word_lengths >= 6) / (n_words + 2),
        np.bincount(line_idx, repeats_prev_word) / (n_words + 2),
        np.maximum(n_words - n_distinct, 0) / (n_words + 2),
        1 - 1 / key_counts[key_idx],
        pc.match_substring_regex(lines, r"^\p{Lu}").to_numpy(zero_copy_only=False),
        pc.match_substring_regex(lines, r"[\p{L}\p{N}][.!?]\s*$").to_numpy(
            zero_copy_only=False
        ),
        *(
            pc.count_substring_regex(lines, regex).to_numpy() / (n_chars + 10)
            for regex in CHARACTER_CLASSES
        ),
    ]
    return (
        np.column_stack(features).astype(np.float32),
        n_chars,
        lines_per_text.offsets.to_numpy(),
    )


def expand_features(features: np.ndarray) -> np.ndarray:
    """Add an intercept and square-root terms, which let the model fit nonlinear effects."""
    return np.column_stack([np.ones(len(features)), features, np.sqrt(features)])


def pass_messages(unary: np.ndarray, coupling: float, first: np.ndarray) -> np.ndarray:
    """Compute each line's message (log-odds of "good") from the preceding lines, for all chains at once.

    Long chains are split into segments that are processed in parallel. Each segment starts from an
    initial estimate, which the previous segment's messages overwrite until they stop changing, so the
    result is exact.
    """
    is_segment_start = first | (np.arange(len(first)) % LINES_PER_SEGMENT == 0)
    last = np.roll(first, -1)
    incoming = np.where(is_segment_start, 0.0, np.nan)
    active_lines = np.flatnonzero(is_segment_start & ~last)
    while len(active_lines):
        belief = unary[active_lines] + incoming[active_lines]
        active_lines = active_lines + 1
        messages = np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)
        changed = messages != incoming[active_lines]
        incoming[active_lines] = messages
        active_lines = active_lines[changed & ~last[active_lines]]
    return incoming


def forward_backward(
    model: LineModel, features: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's unary score and forward and backward messages, which sum to its marginal log-odds.

    ``first`` is a boolean mask marking the first line of each chain.
    """
    last = np.roll(first, -1)
    prev_scores, current_scores, next_scores = (features @ model.weights).T
    unary = (
        current_scores
        + np.roll(prev_scores, 1) * ~first
        + np.roll(next_scores, -1) * ~last
    )
    forward = pass_messages(unary, model.coupling, first)
    backward = pass_messages(unary[::-1], model.coupling, last[::-1])[::-1]
    return unary, forward, backward


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimise_lbfgs(
    loss_and_gradient: Callable, n_params: int, max_steps: int = 500
) -> np.ndarray:
    """Minimise a smooth, strictly convex loss using L-BFGS with backtracking line search.

    Starts from zero and warns if the loss has not converged after ``max_steps``.
    """
    params, history = np.zeros(n_params), []
    loss, gradient = loss_and_gradient(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))

        new_loss, new_gradient = loss_and_gradient(params + direction)
        while new_loss > loss + 1e-4 * (gradient @ direction):
            direction /= 4
            new_loss, new_gradient = loss_and_gradient(params + direction)
        if loss - new_loss <= 1e-5 * loss:
            break
        history = [*history[-19:], (direction, new_gradient - gradient)]
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    else:
        warnings.warn(
            f"the fit has not converged in {max_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return params


def fit_crf(
    features: np.ndarray, is_good: np.ndarray, first: np.ndarray, l2_penalty: float
) -> LineModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood of the line labels."""
    last = np.roll(first, -1)
    n_same_label = np.sum(is_good[~last] == is_good[~first])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LineModel(params[:-1].reshape(-1, 3), params[-1])
        unary, forward, backward = forward_backward(model, features, first)
        log_partition = np.logaddexp(
            unary + forward, np.where(last, 0, model.coupling)
        ).sum()
        loss = log_partition - unary[is_good].sum() - model.coupling * n_same_label

        errors = sigmoid(unary + forward + backward) - is_good
        context_errors = np.column_stack(
            [np.roll(errors * ~first, -1), errors, np.roll(errors * ~last, 1)]
        )
        left = (unary + forward)[~last]
        right = (unary + backward)[~first]
        p_same_label = sigmoid(
            model.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        gradient = np.append(
            features.T @ context_errors, p_same_label.sum() - n_same_label
        )
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    fitted_params = minimise_lbfgs(loss_and_gradient, 3 * features.shape[1] + 1)
    return LineModel(fitted_params[:-1].reshape(-1, 3), fitted_params[-1])


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_chains: int = 10_000,
    l2_penalty: float = 0.1,
) -> LineModel:
    """Train the CRF on documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    At most ``max_documents`` labelled documents are sampled by a hash of the id, and their full texts are
    split into chains of up to 64 lines. The features of at most ``max_chains`` chains, sampled by a hash
    of the id and chain number, are collected to the driver. This avoids biasing training towards lines
    near the start of a document.

    Lines inherit their document's label. Bad documents often contain good lines, such as a header, so a
    first pass without context relabels those. The second pass then sees quality transitions within a
    document and learns the coupling from them.

    Null labels and ids are skipped, rows are deduplicated, and a document with conflicting labels is
    treated as bad. With no labels, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    @F.arrow_udf("array<array<float>>")
    def extract_chain_features(texts: pa.Array) -> pa.Array:
        line_features, _, offsets = extract_line_features(texts)
        size = LINES_PER_TRAINING_CHAIN
        chains = [
            [
                line_features[line : min(line + size, end)].ravel()
                for line in range(start, end, size)
            ]
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(chains, pa.list_(pa.list_(pa.float32())))

    chains = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "good",
            F.posexplode_outer(extract_chain_features("text")).alias(
                "chain_no", "measures"
            ),
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id", "chain_no"), "doc_id", "chain_no", "measures")
        .limit(max_chains)
        .toArrow()
    )
    n_lines = pc.list_value_length(chains["measures"]).to_numpy() // N_MEASURES
    features = expand_features(
        pc.list_flatten(chains["measures"]).to_numpy().reshape(-1, N_MEASURES)
    )
    is_good = np.repeat(chains["good"].to_numpy(), n_lines)
    first = np.zeros(len(is_good), dtype=bool)
    first[np.cumsum(n_lines) - n_lines] = True

    unary_model = fit_crf(features, is_good, np.ones_like(first), l2_penalty)
    is_predicted_good = sigmoid(features @ unary_model.weights[:, 1]) >= 0.9
    return fit_crf(features, is_good | is_predicted_good, first, l2_penalty)


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Return the expected fraction of a text's characters that are in good lines, from 0 to 1.

    Every line is scored, and its length includes the line break. Null or empty text is treated as one
    blank line.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n_rows = 1 + len(texts) * BYTES_PER_SLICE // (texts.nbytes + 1)
            for row in range(0, len(texts), n_rows):
                features, n_chars, offsets = extract_line_features(
                    texts.slice(row, n_rows)
                )
                starts, lengths = offsets[:-1], n_chars + 1.0
                first = np.zeros(len(lengths), dtype=bool)
                first[starts] = True
                p_good = sigmoid(
                    sum(forward_backward(model, expand_features(features), first))
                )
                yield pa.array(
                    np.add.reduceat(p_good * lengths, starts)
                    / np.add.reduceat(lengths, starts)
                )

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(quality_score("text", model) >= min_score)


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic third of the documents as the holdout set for evaluating accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels that are not held out, and score every document.

    Returns one row per input row, including duplicates: doc_id, held_out, score and predicted
    (1 if score >= 0.5). The score depends only on the text; other columns are ignored.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"))
    model = train_line_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
