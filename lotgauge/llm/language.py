"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modeled by a sample text indexed with a suffix automaton. Input text is greedily parsed into phrases,
each the longest match in the sample. Closer languages give longer matches and so fewer phrases. The prediction is the
language with the lowest encoding cost: its phrase count times the bits needed to encode a position in its sample.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.selection import bottom_k_per_group
from lotgauge.llm.text import (
    count_flags_per_run,
    counts_to_run_ids,
    concat_ranges,
    to_struct_array,
    make_text_udf,
    utf8_bytes,
)
from lotgauge.operators.reshape import create_local_df

UNDETERMINED = "und"

# Together with the sample size, this limits the size of the model sent to each task.
MAX_LANGUAGES = 300

# A text may take up at most 1/_SAMPLE_PARTS of a sample, unless its language has too few texts that short.
_SAMPLE_PARTS = 8

# Parsing is vectorized across all blocks of all texts, with each block warmed up on the preceding bytes. Neither size
# affects the result.
BLOCK_BYTES = 512
_WARMUP_BYTES = 96

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class _TextBlocks:
    """Texts split into blocks, longest first. Each is a column of ``steps``: warm-up bytes, block bytes and padding."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        block_counts = -(-sizes // BLOCK_BYTES)
        text_ids = counts_to_run_ids(block_counts)
        block_offsets = (
            concat_ranges(np.zeros_like(block_counts), block_counts) * BLOCK_BYTES
        )
        remaining = sizes[text_ids] - block_offsets
        order = np.argsort(-np.minimum(remaining, BLOCK_BYTES), kind="stable")
        windows = sliding_window_view(
            np.pad(data, (_WARMUP_BYTES, BLOCK_BYTES)), _WARMUP_BYTES + BLOCK_BYTES
        )
        self.steps = np.ascontiguousarray(
            windows[(np.cumsum(sizes)[text_ids] - remaining)[order]].T
        )
        self.owners = text_ids[order]
        self.lengths = np.minimum(remaining, BLOCK_BYTES)[order]
        self.opens_text = block_offsets[order] == 0
        # Column index of the next block of the same text (always a higher index), or -1 for the last block.
        self.following = np.where(
            remaining > BLOCK_BYTES, np.roll(np.argsort(order), -1), -1
        )[order]


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts the substrings of a sample, stored as (state, byte, next state) rows."""

    sample_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
                suffix_links[target] = suffix_links[last] = clone
        edges = [
            (state, byte, target)
            for state, row in enumerate(transitions)
            for byte, target in row.items()
        ]
        return cls(len(sample), np.array(edges, np.int32).reshape(-1, 3))

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase: a flag bit, plus a sample position or a literal byte not in the sample."""
        return 1 + math.log2(max(self.sample_bytes, 256))

    def count_phrases(self, blocks: _TextBlocks) -> np.ndarray:
        """Count the phrases that start in each block when its text is parsed from the beginning.

        Parses from different offsets converge quickly, so the warm-up almost always finds a block's start state. If
        the previous block ends in a different state, the block is reparsed from that state.
        """
        byte_to_symbol, table, restart_bound = self._parsing_table()
        symbols = np.frombuffer(
            blocks.steps.tobytes().translate(byte_to_symbol), np.uint8
        ).reshape(blocks.steps.shape)
        warmup_symbols, block_symbols = np.split(symbols, [_WARMUP_BYTES])
        start_states = np.zeros(len(blocks.lengths), np.int32)
        counts = np.zeros(len(blocks.lengths), np.int16)
        for row in warmup_symbols:
            start_states = table.take(start_states + row)
        start_states[blocks.opens_text] = 0
        states = start_states.copy()
        for row, n_active in zip(
            block_symbols, np.searchsorted(-blocks.lengths, -np.arange(BLOCK_BYTES))
        ):
            states[:n_active] = table.take(states[:n_active] + row[:n_active])
            counts[:n_active] += states[:n_active] < restart_bound

        transitions = memoryview(table)
        next_block = blocks.following
        for block in np.flatnonzero(
            (next_block >= 0) & (states != start_states[next_block])
        ):
            while (
                next_block[block] >= 0
                and states[block] != start_states[next_block[block]]
            ):
                state = int(states[block])
                block = next_block[block]
                n_phrases = 0
                start_states[block] = state
                for symbol in block_symbols[: blocks.lengths[block], block].tolist():
                    state = transitions[state + symbol]
                    n_phrases += state < restart_bound
                states[block], counts[block] = state, n_phrases
        return counts

    def _parsing_table(self) -> tuple[bytes, np.ndarray, int]:
        """Build a dense transition table in which a missing edge starts a new phrase with the current byte.

        The first rows are restart states, meaning "a phrase just started with this symbol". Symbol 0 is any byte not
        in the sample. Entries are row offsets, so a single comparison with the returned bound detects a new phrase.
        """
        states, edge_bytes, targets = self.edges.T
        alphabet = np.flatnonzero(np.bincount(edge_bytes))
        width = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + targets.max() + 1, 1)
        )
        table[width + states, byte_to_symbol[edge_bytes]] = (width + targets) * width
        table[1:width] = table[table[width, 1:] // width]
        return byte_to_symbol.tobytes(), table.ravel(), width * width


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, text: Column) -> Column:
        """Classify the full text, returning a struct of ``lang_pred`` with its ``score`` and ``bits_per_byte``.

        ``score`` is the probability of the predicted language relative to the other languages and a baseline of eight
        bits per byte, so it is near 0 for unseen scripts or gibberish. Ties resolve to the first language by name.
        Returns 'und' with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        predict_udf = make_text_udf(
            self._predict, "lang_pred string, score double, bits_per_byte double", 2**22
        )
        return predict_udf(F.when(text.rlike(_LETTER), text))

    def phrase_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count per language and text, and the number of bytes parsed per text."""
        data, sizes = _normalize_texts(texts)
        blocks = _TextBlocks(data, sizes)
        counts = [
            np.bincount(blocks.owners, model.count_phrases(blocks), len(texts))
            for model in self.automata.values()
        ]
        return np.array(counts), sizes

    def _predict(self, texts: pa.Array) -> pa.Array:
        n_rows = len(texts)
        if not self.automata:
            nulls = pa.nulls(n_rows, pa.float64())
            return to_struct_array(
                lang_pred=pa.array([UNDETERMINED] * n_rows),
                score=np.zeros(n_rows),
                bits_per_byte=nulls,
            )
        counts, sizes = self.phrase_counts(texts)
        bits = counts * np.array(
            [[automaton.phrase_bits] for automaton in self.automata.values()]
        )
        min_bits = bits.min(axis=0)
        score = np.exp2(
            -np.logaddexp2.reduce(min_bits - np.vstack([bits, 8.0 * sizes]), axis=0)
        )
        is_empty = pc.binary_length(texts).to_numpy() == 0
        labels = pa.array([*self.automata, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(
                np.where(is_empty, len(self.automata), bits.argmin(axis=0))
            ),
            score=np.where(is_empty, 0.0, score),
            bits_per_byte=pa.array(min_bits / sizes, mask=is_empty),
        )


def fit_language_identifier(
    labelled_docs: DataFrame, sample_docs: int = 256, sample_bytes: int = 2**15
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Training data is bounded by sampling rows, and texts are never truncated. Each language uses as many of
    ``sample_docs`` texts as fit in ``sample_bytes``, or only its shortest text if all exceed that limit.
    Texts are deduplicated and sampled by hash, so the result does not depend on ids or row order.
    """
    valid_docs = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    )
    texts = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    sample_keys = create_local_df(
        texts.sparkSession,
        _select_sample_keys(texts, sample_docs, sample_bytes),
        "lang string, draw long",
    )
    samples = texts.join(F.broadcast(sample_keys), ["lang", "draw"]).distinct()

    def build_automaton(group: pa.Table) -> pa.Table:
        normalized, _ = _normalize_texts(
            group.sort_by("draw")["text"].combine_chunks().cast(pa.string())
        )
        automaton = SuffixAutomaton.of(normalized.tobytes())
        return pa.table(
            {
                "lang": group["lang"][:1],
                "bytes": [automaton.sample_bytes],
                "edges": [automaton.edges.tobytes()],
            }
        )

    models = sorted(
        samples.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, bytes long, edges binary")
        .collect()
    )
    return LanguageIdentifier(
        {
            lang: SuffixAutomaton(size, np.frombuffer(edges, np.int32).reshape(-1, 3))
            for lang, size, edges in models
        }
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the three ``predict`` columns, replacing any with the same name. Duplicate rows are preserved."""
    prediction = identifier.predict(F.col("text"))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.1
) -> DataFrame:
    """Keep rows that score at least ``min_score``. The low default keeps short texts that match several languages.

    If the model has no languages, there is no basis for rejecting any, so every text containing a letter is kept.
    """
    if not identifier.automata:
        return docs.filter(F.col("text").rlike(_LETTER))
    return docs.filter(identifier.predict(F.col("text"))["score"] >= min_score)


def _select_sample_keys(
    texts: DataFrame, sample_docs: int, sample_bytes: int
) -> list[tuple[str, int]]:
    """Return the (``lang``, ``draw``) keys of the training sample without shuffling the text column."""
    size = F.octet_length("text")
    excess = F.greatest(size - sample_bytes // _SAMPLE_PARTS, F.lit(0))
    sizes = texts.select(
        "lang", excess.alias("excess"), "draw", size.alias("size")
    ).distinct()
    candidates = bottom_k_per_group(sizes, ["lang"], sample_docs).take(
        MAX_LANGUAGES * sample_docs + 1
    )
    sample_keys, bytes_by_lang = [], Counter()
    for row in sorted(candidates):
        if (
            not bytes_by_lang[row.lang]
            or bytes_by_lang[row.lang] + row.size <= sample_bytes
        ):
            sample_keys.append((row.lang, row.draw))
            bytes_by_lang[row.lang] += row.size
    if len(bytes_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    return sample_keys


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad texts, collapsing runs of ASCII non-letters to one space. Return the bytes and sizes."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = np.frombuffer(
        data.tobytes().translate(_ASCII_NON_LETTERS_TO_SPACE), np.uint8
    )
    is_space = data == _SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], np.diff(offsets) - count_flags_per_run(
        is_extra_space, offsets
    )
