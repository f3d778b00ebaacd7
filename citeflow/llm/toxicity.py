"""Score texts for toxicity with a weighted k-nearest-neighbour vote over labelled examples.

Texts are TF-IDF vectors over the lowercased vocabulary of the examples. Document frequencies come from the clean
examples only, so an insult is not down-weighted for being common in toxic ones. Nearest neighbours are found by exact
cosine search in a block-max index (``block_max``) over a bounded sample of examples; scoring requires no shuffle.

Each vote is weighted by cosine similarity. The closest neighbours detect a text that resembles an example, but a few
insults in a long text only show up as a slight shift in a large neighbourhood. Votes are therefore computed at several
neighbourhood sizes and combined into one score by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    log,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from citeflow.functions.text import or_empty
from citeflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_starts,
    slice_by_bytes,
    struct_array,
)
from citeflow.llm.block_max import BlockMaxIndex, quantize_weights
from citeflow.llm.frames import (
    SLICE_BYTES,
    map_batches,
    broadcast_per_worker,
    with_computed_columns,
    workspace,
)
from citeflow.llm.texts import hash_spans, to_text_buffer, split_alphanumeric
from citeflow.operators.skew import skew_join

# Number of nested neighbourhoods. Each is a quarter of the size of the next larger one.
N_NEIGHBOURHOODS = 4

# Smoothing: the toxic class prior counts in every neighbourhood as a neighbour with this cosine similarity.
PRIOR_WEIGHT = 0.1

# L2 penalty on the calibration coefficients, which keeps them finite if the classes are perfectly separable. It is
# scaled by each feature's mean square, since large neighbourhoods yield small values even when they are confident.
RIDGE_PENALTY = 0.1

# Low bits reserved for the row index when it is packed into one integer with a term hash.
_ROW_BITS = 21

# Number of texts whose neighbours are held in memory at once.
_SCORING_BATCH_SIZE = 1_000


class Vocabulary(NamedTuple):
    """Sorted term hashes and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray


class ToxicityModel(NamedTuple):
    """Indexed labelled examples. ``calibration`` holds an intercept and one coefficient per neighbourhood."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    k: int
    calibration: Sequence[float] = ()

    @property
    def prior(self) -> float:
        return (self.toxic.sum() + 0.5) / (len(self.toxic) + 1)


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term, row, count) arrays for all words in the texts, sorted by term and row."""
    buffer = to_text_buffer(pc.utf8_lower(texts))
    starts, ends, offsets = split_alphanumeric(buffer)
    terms = hash_spans(buffer.data, starts, ends) >> _ROW_BITS
    keys, counts = np.unique(
        terms << _ROW_BITS | segment_ids(offsets).view(np.uint64), return_counts=True
    )
    return (
        (keys >> _ROW_BITS).view(np.int64),
        (keys & (1 << _ROW_BITS) - 1).view(np.int64),
        counts,
    )


def tfidf_vectors(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, term ids and weights of L2-normalized TF-IDF vectors, with TF = 1 + log(count)."""
    terms, rows, counts = _term_counts(texts)
    term_ids = np.searchsorted(vocabulary.terms, terms)
    in_vocab = np.flatnonzero(term_ids < len(vocabulary.terms))
    in_vocab = in_vocab[vocabulary.terms[term_ids[in_vocab]] == terms[in_vocab]]
    in_vocab = in_vocab[
        np.argsort(rows[in_vocab].astype(np.min_scalar_type(len(texts))), kind="stable")
    ]
    rows = rows[in_vocab]
    term_ids = term_ids[in_vocab]
    weights = (1 + np.log(counts[in_vocab])) * vocabulary.idf[term_ids]
    norms = np.sqrt(np.bincount(rows, weights**2))
    return (
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        term_ids,
        quantize_weights(weights / norms[rows]),
    )


def _select_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts in hash order, up to the limits. Return (example, doc_id, toxic, text)."""
    text = or_empty("text")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic") > 0).alias("toxic"))
    )
    hashed = docs.select(
        "doc_id", xxhash64(text).alias("hash"), octet_length(text).alias("size")
    )
    sample = (
        skew_join(hashed.filter(col("size") <= max_bytes), doc_labels, "doc_id")
        .groupBy("hash", "size")
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"),
            F.max("toxic").alias("toxic"),
        )
        .orderBy("hash", "size")
        .limit(max_examples)
        .toArrow()
    )
    sample = sample[
        : np.count_nonzero(
            lengths_to_offsets(sample["size"].to_numpy())[1:] <= max_bytes
        )
    ]
    sample = docs.sparkSession.createDataFrame(
        sample.append_column("example", pa.array(np.arange(len(sample))))
    )
    texts = docs.select(
        xxhash64(text).alias("hash"),
        octet_length(text).alias("size"),
        text.alias("text"),
    )
    matched = texts.join(broadcast(sample), ["hash", "size"])
    return matched.select(
        "example", "doc_id", "toxic", make_valid_utf8("text").alias("text")
    ).distinct()


def _build_vocabulary(examples: DataFrame) -> Vocabulary:
    """Build the vocabulary from all examples, computing IDF from the clean examples only."""

    def count_clean_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            terms, rows, _ = _term_counts(chunk["text"])
            term_starts = run_starts(terms)
            is_clean = ~chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            yield terms[term_starts], np.diff(
                lengths_to_offsets(is_clean)[np.append(term_starts, len(terms))]
            )

    idf = log((examples.filter("NOT toxic").count() + 1) / (F.sum("n_clean") + 0.5))
    counts = map_batches(
        examples.select("text", "toxic"),
        count_clean_docs,
        "term bigint, n_clean bigint",
    )
    table = counts.groupBy("term").agg(idf.alias("idf")).toArrow().sort_by("term")
    return Vocabulary(table["term"].to_numpy(), table["idf"].to_numpy())


def _index_examples(examples: DataFrame, k: int) -> ToxicityModel:
    vocabulary = _build_vocabulary(examples)
    get_vocabulary = broadcast_per_worker(examples.sparkSession, lambda: vocabulary)

    def vectorize(texts: pa.Array) -> Sequence:
        offsets, *columns = tfidf_vectors(texts, get_vocabulary())
        return [list_array(column, offsets) for column in columns]

    table = (
        with_computed_columns(
            examples, vectorize, "terms array<int>, weights array<float>"
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("example")
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    index = BlockMaxIndex(offsets, terms, weights, len(vocabulary.terms))
    return ToxicityModel(
        vocabulary, index, table["doc_id"].to_numpy(), table["toxic"].to_numpy(), k
    )


def _iter_neighbours(
    model: ToxicityModel, texts: pa.Array, k: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for start in range(0, len(texts), _SCORING_BATCH_SIZE):
        rows = slice(start, start + _SCORING_BATCH_SIZE)
        yield rows, *model.index.nearest(
            *tfidf_vectors(texts[rows], model.vocabulary), k
        )[:2]


def _vote_features(
    model: ToxicityModel, neighbours: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return per-text features: an intercept, then each neighbourhood's toxic log odds minus the prior's, largest first.

    A few neighbours are more likely to agree by chance than many, so all features are scaled by the square root of
    the fraction of neighbours with positive similarity.
    """
    prior = model.prior
    toxic = np.append(model.toxic, False)[neighbours]
    cutoffs = (model.k - 1) // 4 ** np.arange(N_NEIGHBOURHOODS)
    toxic_votes = (cosines * toxic).cumsum(axis=1)[:, cutoffs] / prior + PRIOR_WEIGHT
    clean_votes = (cosines * ~toxic).cumsum(axis=1)[:, cutoffs] / (
        1 - prior
    ) + PRIOR_WEIGHT
    coverage = (cosines > 0).sum(axis=1, keepdims=True) / np.clip(
        len(model.toxic), 1, model.k
    )
    return np.pad(
        np.log(toxic_votes / clean_votes), ((0, 0), (1, 0)), constant_values=1
    ) * np.sqrt(coverage)


def _leave_one_out_votes(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Compute ``_vote_features`` for each example, excluding the example from its own neighbours."""
    get_model = broadcast_per_worker(examples.sparkSession, lambda: model)

    def compute_votes(texts: pa.Array, example_ids: pa.Array) -> Sequence:
        votes = []
        for rows, *matches in _iter_neighbours(get_model(), texts, get_model().k + 1):
            others = np.argsort(
                matches[0] == example_ids.to_numpy()[rows, None], axis=1, kind="stable"
            )[:, :-1]
            votes += _vote_features(
                get_model(),
                *(np.take_along_axis(array, others, axis=1) for array in matches),
            ).tolist()
        return [votes]

    votes_df = with_computed_columns(
        examples, compute_votes, "votes array<double>", ["text", "example"]
    ).select("example", "votes")
    return (
        pc.list_flatten(votes_df.toArrow().sort_by("example")["votes"])
        .to_numpy()
        .reshape(-1, N_NEIGHBOURHOODS + 1)
    )


def _log_odds(
    model: ToxicityModel, features: np.ndarray, coefficients: Sequence[float]
) -> np.ndarray:
    return np.log(model.prior / (1 - model.prior)) + (features * coefficients).sum(
        axis=1
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression coefficients by Newton's method with a backtracking line search."""
    penalty = RIDGE_PENALTY * ((features**2).sum(axis=0) + 1) / (len(features) + 1)

    def loss(coefficients: np.ndarray) -> float:
        log_losses = np.logaddexp(
            0, (1 - 2 * model.toxic) * _log_odds(model, features, coefficients)
        )
        return log_losses.sum() + penalty @ coefficients**2 / 2

    coefficients, step = np.zeros(features.shape[1]), np.ones(1)
    while np.abs(step).max() > 1e-9:
        scores = _logistic(_log_odds(model, features, coefficients))
        hessian = features.T * (scores * (1 - scores)) @ features + np.diag(penalty)
        step = np.linalg.solve(
            hessian, features.T @ (model.toxic - scores) - penalty * coefficients
        )
        while np.abs(step).max() > 1e-9 and loss(coefficients + step) >= loss(
            coefficients
        ):
            step /= 2
        coefficients = coefficients + step
    return coefficients


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 256,
    max_examples: int = 6_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Index labelled documents and calibrate on the leave-one-out votes of their ``k`` nearest neighbours.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. Duplicate texts become one example,
    which is toxic if any of its labels is. The examples are a hash sample of at most ``max_examples`` untruncated texts
    and ``max_bytes`` bytes, which bounds all collected and broadcast data as well as the scoring time per text.
    """
    with workspace(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(_select_examples(docs, labels, max_examples, max_bytes))
        model = _index_examples(examples, k)
        return model._replace(
            calibration=_calibrate(model, _leave_one_out_votes(examples, model))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, n_evidence: int = 15
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= ``threshold``) and ``evidence``, using only the full text.

    ``evidence`` lists up to ``n_evidence`` neighbours, nearest first, with ties broken by sample order. A text that
    shares no word with any example, such as a null or empty one, has no evidence and scores the toxic class prior,
    which is 0.5 if there are no examples. Rows are scored independently, so duplicates get the same score and empty
    input gives empty output.
    """
    get_model = broadcast_per_worker(docs.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> Sequence:
        local_model = get_model()
        scores = []
        evidence = []
        for _, neighbours, cosines in _iter_neighbours(
            local_model, texts, local_model.k
        ):
            scores.append(
                _logistic(
                    _log_odds(
                        local_model,
                        _vote_features(local_model, neighbours, cosines),
                        local_model.calibration,
                    )
                )
            )
            is_evidence = (cosines > 0) & (np.arange(local_model.k) < n_evidence)
            fields = {
                "doc_id": local_model.doc_ids[neighbours[is_evidence]],
                "cosine": cosines[is_evidence],
            }
            structs = struct_array(
                **fields, toxic=local_model.toxic[neighbours[is_evidence]]
            )
            evidence.append(
                list_array(structs, lengths_to_offsets(is_evidence.sum(axis=1)))
            )
        return np.concatenate(scores), pa.concat_arrays(evidence)

    schema = "score double, evidence array<struct<doc_id: bigint, cosine: double, toxic: boolean>>"
    scored = with_computed_columns(docs, score_batch, schema, [make_valid_utf8("text")])
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
