"""Language identification by cross-parsing.

See Ziv and Merhav, "A measure of relative entropy between individual sequences with application to
universal classification" (1993). A text is cut, from left to right, into the longest phrases that
occur in a language's sample text, which a suffix automaton of the sample finds in one step per
byte. Naming a phrase costs the logarithm of the sample's length, so phrases per byte times that
logarithm estimate the cross entropy. The language with the least wins.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.tasks import (
    lengths_to_offsets,
    iter_chunk_slices,
    ship_package,
    flatten_texts,
)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 256
SAMPLE_CHARS = 65_536
MAX_LANGUAGES = 256
# Random letters match about two bytes at a time, and text in a known language five or more.
MIN_MATCH_LENGTH = 2.5
CHUNK_BYTES = 2 << 20
# Texts are cut into lanes of this many bytes, which NumPy takes through an automaton side by side.
LANE_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_BLANK, _PADDING = ord(" "), 0
_GUESS_BYTES = 48
# Every ASCII character but the small letters becomes a blank.
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).islower() else _BLANK for byte in range(256)],
    np.uint8,
)


class PhraseCounter:
    """The suffix automaton of a sample, as a table that also says where a new phrase begins.

    An entry is twice the position of the next state's row, plus 1 if the byte starts a phrase.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        unknown = len(alphabet)
        padding = len(alphabet) + 1
        width = len(alphabet) + 2
        self._columns = np.full(256, unknown, np.uint8)
        self._columns[alphabet] = range(len(alphabet))
        self._columns[_PADDING] = padding
        moves = _build_suffix_automaton(
            self._columns[np.frombuffer(sample, np.uint8)].tolist()
        )

        table = np.zeros((len(moves), width), np.int32)
        for state, onward in enumerate(moves):
            for column, target in onward.items():
                table[state, column] = 2 * width * target
        # No phrase is open in the first state. A byte that the sample lacks leads back there.
        table[0] += 1
        np.copyto(table, table[0].copy(), where=table == 0)
        table[:, padding] = 2 * width * np.arange(len(moves))
        self._table = table.ravel()

    def count(self, lanes: np.ndarray, continues: np.ndarray) -> np.ndarray:
        """The phrases that begin in each lane, a column of bytes.

        A lane that ``continues`` the one before must start in the state in which that one ends.
        Parses soon fall into step wherever they start, so the state is first guessed from the last
        few bytes, and only lanes with a wrong guess are parsed again.
        """
        lanes = self._columns.take(lanes)
        starts = np.zeros(lanes.shape[1], np.int32)
        ends, phrases = self._run(lanes[-_GUESS_BYTES:], starts)
        starts = starts - 1
        while len(
            stale := np.flatnonzero((wanted := np.roll(ends, 1) * continues) != starts)
        ):
            starts = wanted
            ends[stale], phrases[stale] = self._run(
                lanes.take(stale, axis=1), starts[stale]
            )
        return phrases

    def _run(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrases = np.zeros_like(states)
        for columns in lanes:
            states = self._table.take(states + columns)
            phrases += states & 1
            states >>= 1
        return states, phrases


@dataclass(frozen=True)
class LanguageModel:
    """The sample text of each language, in lower case and with single blanks between words."""

    samples: dict[str, bytes]

    @cached_property
    def _counters(self) -> list[PhraseCounter]:
        return [PhraseCounter(sample) for sample in self.samples.values()]

    def phrase_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The phrases that each text (row) needs in each language (column), and its bytes."""
        data, bounds = normalise_texts(texts)
        sizes = np.diff(bounds)
        firsts = lengths_to_offsets(sizes // LANE_BYTES + 1)
        lanes = np.full(firsts[-1] * LANE_BYTES, _PADDING, np.uint8)
        for place, start, size in zip(firsts * LANE_BYTES, bounds, sizes):
            lanes[place : place + size] = data[start : start + size]
        lanes = np.ascontiguousarray(lanes.reshape(-1, LANE_BYTES).T)
        continues = np.ones(firsts[-1], bool)
        continues[firsts[:-1]] = False
        counts = [counter.count(lanes, continues) for counter in self._counters]
        return np.add.reduceat(np.column_stack(counts), firsts[:-1]), sizes

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """The columns that :func:`with_language` adds."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, match_lengths = np.zeros((2, len(texts)))
        known = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.samples and len(known):
            phrases, sizes = self.phrase_counts(texts.take(known))
            # A phrase is a place in the sample, or else one of the 256 bytes.
            bits = phrases * np.log2(
                [len(sample) + 256 for sample in self.samples.values()]
            )
            best = bits.argmin(axis=1)
            labels[known] = np.array(list(self.samples), object)[best]
            scores[known] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
                axis=1
            )
            match_lengths[known] = sizes / phrases[np.arange(len(best)), best]
        columns = [pa.array(labels, pa.string()), scores, match_lengths]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "match_length"]
        )


def has_letter(text: Column) -> Column:
    """Whether a text has anything that could show its language."""
    return text.rlike(_LETTER_PATTERN)


def fit_language_model(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Learn from a bounded sample of the rows that have a ``lang`` and a letter in their text.

    Per language, a hash of ``doc_id`` picks at most ``sample_documents`` rows. They give excerpts
    of equal length, ``sample_chars`` characters in all; equal excerpts count once. No such rows
    give a model without languages. More than ``max_languages`` labels are refused, which bounds
    the model.
    """
    usable = labelled.filter(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    ).select(
        "lang",
        "text",
        (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53).alias("draw"),
    )
    census = (
        usable.groupBy("lang").agg(F.count("*"), F.min("draw")).head(max_languages + 1)
    )
    if len(census) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} different labels in lang"
        )
    # Twice the wanted share passes the filter, so only a few hundred rows per language are sorted.
    plan = [
        (
            lang,
            least + 2 * sample_documents / rows,
            sample_chars // min(rows, sample_documents),
        )
        for lang, rows, least in census
    ]
    plan = labelled.sparkSession.createDataFrame(
        plan, "lang string, most_draw double, chars int"
    )
    middle = (
        F.greatest((F.length("text") - F.col("chars")) / 2, F.lit(0)).cast("int") + 1
    )
    in_order = Window.partitionBy("lang").orderBy("draw", "excerpt")
    chosen = (
        usable.join(F.broadcast(plan), "lang")
        .filter("draw <= most_draw")
        .select(
            "lang", "draw", F.substring("text", middle, F.col("chars")).alias("excerpt")
        )
        .withColumn("place", F.row_number().over(in_order))
        .filter(F.col("place") <= sample_documents)
    )
    excerpts = defaultdict(set)
    for lang, excerpt in chosen.select("lang", "excerpt").collect():
        excerpts[lang].add(excerpt)
    joined = {
        lang: pa.array([" ".join(sorted(excerpts[lang]))]) for lang in sorted(excerpts)
    }
    return LanguageModel(
        {lang: normalise_texts(text)[0].tobytes() for lang, text in joined.items()}
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, judged from the whole ``text`` alone. It is a struct of:

    - ``lang_pred``: the language with the least cross entropy, the first by name in a tie.
    - ``score``: that language's share of the likelihood among all languages, from 0 to 1.
    - ``match_length``: the mean bytes per phrase in it. Near 1, the text is in none of them.

    They are ``und``, 0 and 0 if the text is null or has no letter, or the model has no language.
    All rows and columns are kept, except that a column named ``language`` is replaced.
    """
    ship_package(documents.sparkSession)
    # Only the samples travel; each worker builds the automata once.
    shared = documents.sparkSession.sparkContext.broadcast(LanguageModel(model.samples))

    @F.arrow_udf("struct<lang_pred: string, score: double, match_length: double>")
    def identify(texts: pa.Array) -> pa.Array:
        parts = [
            shared.value.identify(texts[rows])
            for rows in iter_chunk_slices(texts, CHUNK_BYTES)
        ]
        return pa.concat_arrays(parts)

    # So marked, the function is not run a second time for a filter on its result.
    return documents.withColumn("language", identify.asNondeterministic()("text"))


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_match_length: float = MIN_MATCH_LENGTH,
) -> DataFrame:
    """Keep, unchanged, the rows whose text matches some language in long enough phrases.

    Texts that are null or have no letter go. A model without languages rejects no others.
    """
    if not model.samples:
        return documents.filter(has_letter(F.col("text")))
    judged = with_language(documents.select(F.struct("*").alias("row"), "text"), model)
    return judged.filter(F.col("language.match_length") >= min_match_length).select(
        "row.*"
    )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts in lower case, with one blank around and between the words."""
    blank = pa.scalar(" ", texts.type)
    nothing = pa.scalar("", texts.type)
    framed = pc.binary_join_element_wise(blank, pc.utf8_lower(texts), blank, nothing)
    data, bounds = flatten_texts(framed)
    data = _BYTE_NORMALISATION_TABLE.take(data)
    surplus = np.append(False, (data[1:] == _BLANK) & (data[:-1] == _BLANK))
    surplus[bounds[:-1]] = False
    return data[~surplus], bounds - np.searchsorted(np.flatnonzero(surplus), bounds)


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The moves of the smallest automaton that follows every substring (Blumer et al., 1985)."""
    moves: list[dict[int, int]] = [{}]
    links, depths, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(moves)
        moves.append({})
        links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = moves[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(moves)
            moves.append(dict(moves[target]))
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and moves[state][symbol] == target:
                moves[state][symbol] = clone
                state = links[state]
    return moves
