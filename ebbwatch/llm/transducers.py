"""A word-level BPE tokenizer, compiled to a cascade of two deterministic transducers.

The *splitter* (``PreTokenizer``) has eight states and marks where each pre-tokenized piece ends.
The *merger* (``BpeMerger``) reads a piece character by character, and each transition emits the
tokens that it finalises. Whitespace resets both, so each distinct word in a batch is processed
once. The ``tokenizers`` library is used only to classify single characters and to normalise words
that contain combining marks.
"""

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models

from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    prefix_scan,
    expand_ranges,
    split_words,
)

# The pre-tokenizer pattern that the splitter implements.
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes. ALONE is a single-character piece; the last four are contraction letters.
BLANK, ALONE, SYMBOL, QUOTE, LETTER, STMD, RV, E, L = CLASSES = range(9)
NAMED_CLASSES = (
    {"'": QUOTE, "e": E, "l": L} | dict.fromkeys("stmd", STMD) | dict.fromkeys("rv", RV)
)

# Splitter states. ENDED_2 and ENDED_3 mark a completed contraction of two or three characters.
START, IN_WORD, IN_SYMBOLS, QUOTED, QUOTED_RV, QUOTED_L, ENDED_2, ENDED_3 = STATES = (
    range(8)
)
CONTRACTIONS = {
    (QUOTED, STMD): ENDED_2,
    (QUOTED, RV): QUOTED_RV,
    (QUOTED, L): QUOTED_L,
    (QUOTED_RV, E): ENDED_3,
    (QUOTED_L, L): ENDED_3,
}

# Special tokens are replaced by surrogate code points, which never occur in valid text.
FIRST_SPECIAL = 0xD800

# A merger input symbol packs a code point with an end-of-piece flag in the lowest bit.
SYMBOL_BITS = 22
SLOT_BITS = 20
MAX_TRANSITIONS = 600_000
MIN_LANES = 24


def _split_step(state: int, kind: int) -> tuple[int, bool]:
    """Return the splitter's next state and whether the character continues the current piece."""
    if (state, kind) in CONTRACTIONS:
        next_state = CONTRACTIONS[state, kind]
        return next_state, next_state in (ENDED_2, ENDED_3)
    if kind >= LETTER:
        return IN_WORD, state in (IN_WORD, QUOTED_RV, QUOTED_L)
    if kind in (SYMBOL, QUOTE) and state in (IN_SYMBOLS, QUOTED):
        return IN_SYMBOLS, True
    return {SYMBOL: IN_SYMBOLS, QUOTE: QUOTED}.get(kind, START), False


class PreTokenizer:
    """The pre-tokenizer as a finite set of state maps with a precomputed composition table."""

    def __init__(self):
        transitions = np.array(
            [[_split_step(state, kind) for state in STATES] for kind in CLASSES]
        )
        class_maps = [tuple(targets) for targets in transitions[:, :, 0].tolist()]
        maps = list(dict.fromkeys(class_maps))
        for first in maps:
            maps += sorted(
                {self._then(first, second) for second in class_maps} - set(maps)
            )
        composed = [
            maps.index(self._then(first, second)) for first in maps for second in maps
        ]
        self._composed = np.array(composed, np.uint16)
        self._map_of_class = np.array(
            [maps.index(class_map) for class_map in class_maps], np.uint16
        )
        self._exit = np.array([state_map[START] for state_map in maps], np.uint8)
        self._continues = transitions[:, :, 1].astype(bool).ravel()

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._exit) + second)

    def piece_ends(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that end a piece. Whitespace always counts as an end."""
        states = self._exit.take(
            prefix_scan(self._map_of_class.take(classes), self._compose)
        )
        piece_continues = np.zeros(len(classes), bool)
        piece_continues[:-1] = self._continues.take(
            classes[1:] * len(STATES) + states[:-1]
        )
        piece_continues[:-2] |= states[2:] == ENDED_3
        return ~piece_continues


class BpeMerger:
    """Byte-pair merging as a lazily determinised subsequential transducer.

    A state is the tail of a piece whose tokenization can still change with later characters. The
    state space is finite but too large to enumerate, so the transition table is built on demand
    and reset once it exceeds ``MAX_TRANSITIONS``.
    """

    def __init__(self, model: dict, special_ids: Sequence[int]):
        self._vocabulary = model["vocab"]
        self._special_ids = special_ids
        self._suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        stripped_tokens = {
            token.removesuffix(self._suffix) for token in self._vocabulary
        }
        self._prefixes = {
            token[:end] for token in stripped_tokens for end in range(len(token))
        }
        # Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
        unprintable_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._spelling = {
            byte: 256 + index for index, byte in enumerate(unprintable_bytes)
        }
        self._numbers = None

    def _reset(self) -> None:
        self._tails, self._states, self._numbers = [""], {"": 0}, {}
        # Indexed by transition id. Transition 0 is reserved for whitespace and emits nothing.
        self.counts, self._targets, self._firsts = (array("i", [0]) for _ in range(3))
        self._outputs = array("i")
        self._slot_keys = np.full(1 << SLOT_BITS, -1, np.int64)
        self._slot_numbers = np.zeros(1 << SLOT_BITS, np.int32)

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(min_rank)
            tokens[pos] += tokens.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], tokens[pos]), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), no_merge_rank)
        return tokens

    def _settle(
        self, tail: str, code: int, is_piece_end: bool
    ) -> tuple[list[int], str]:
        """Consume one character and return the finalised token ids and the pending tail.

        Any continuation of the piece has a token boundary at a position where the rest of the tail
        is a prefix of some token. Leading tokens common to all such boundaries are final.
        """
        if 0 <= code - FIRST_SPECIAL < len(self._special_ids):
            return [self._special_ids[code - FIRST_SPECIAL]], ""
        tail += chr(code).encode().decode("latin-1").translate(self._spelling)
        if is_piece_end:
            tokens = self._merge([*tail[:-1], tail[-1] + self._suffix])
        elif tail in self._prefixes:
            tokens = []
        else:
            boundaries = [
                pos for pos in range(1, len(tail) + 1) if tail[pos:] in self._prefixes
            ]
            tokens = commonprefix([self._merge(list(tail[:pos])) for pos in boundaries])
        return [self._vocabulary[token] for token in tokens], tail[
            sum(map(len, tokens)) :
        ]

    def _transition(self, key: int) -> int:
        """Return the transition id for a packed (state, symbol) key, compiling it on first use."""
        if key not in self._numbers:
            state, symbol = divmod(key, 1 << SYMBOL_BITS)
            token_ids, tail = self._settle(self._tails[state], *divmod(symbol, 2))
            if tail not in self._states:
                self._states[tail] = len(self._tails)
                self._tails.append(tail)
            self._numbers[key] = len(self.counts)
            self._targets.append(self._states[tail])
            self.counts.append(len(token_ids))
            self._firsts.append(len(self._outputs))
            self._outputs.extend(token_ids)
        return self._numbers[key]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up transition ids in bulk, using a direct-mapped cache stored in NumPy arrays."""
        slots = (keys * 0x61C8864680B583EB >> 64 - SLOT_BITS) & (1 << SLOT_BITS) - 1
        transition_ids = self._slot_numbers.take(slots)
        misses = np.flatnonzero(self._slot_keys.take(slots) != keys)
        if len(misses):
            transition_ids[misses] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            missed_slots, first_indices = np.unique(slots[misses], return_index=True)
            self._slot_keys[missed_slots] = keys[misses[first_indices]]
            self._slot_numbers[missed_slots] = transition_ids[misses[first_indices]]
        return transition_ids

    def run(self, symbols: np.ndarray, piece_starts: np.ndarray) -> np.ndarray:
        """Return the transition id taken at each symbol, advancing the pieces in lockstep."""
        if self._numbers is None or len(self._numbers) > MAX_TRANSITIONS:
            self._reset()
        path = np.zeros(len(symbols), np.int32)
        positions = piece_starts
        states = np.zeros(len(piece_starts), np.int64)
        while len(positions) >= MIN_LANES:
            current_symbols = symbols.take(positions)
            path[positions] = transition_ids = self._transitions(
                states << SYMBOL_BITS | current_symbols
            )
            active = np.flatnonzero(current_symbols & 1 == 0)
            states = (
                np.asarray(self._targets)
                .take(transition_ids.take(active))
                .astype(np.int64)
            )
            positions = positions.take(active) + 1
        for start, state in zip(positions.tolist(), states.tolist(), strict=True):
            for pos in range(start, len(symbols)):
                symbol = symbols.item(pos)
                path[pos] = transition_id = self._transition(
                    state << SYMBOL_BITS | symbol
                )
                state = self._targets[transition_id]
                if symbol & 1:
                    break
        return path

    def emitted(self, path: np.ndarray) -> np.ndarray:
        """Return the token ids emitted along ``path``, which must come from the latest ``run``."""
        counts = np.asarray(self.counts).take(path)
        emitting = np.flatnonzero(counts)
        output_starts = np.asarray(self._firsts).take(path.take(emitting))
        return np.asarray(self._outputs).take(
            expand_ranges(output_starts, counts.take(emitting))
        )


class CompiledTokenizer:
    """A tokenizer whose counts and ids match ``tokenizers`` with ``add_special_tokens=False``.

    Args:
        definition: Parsed tokenizer JSON. Anything but a lower-casing word-level BPE is rejected.
    """

    _UNSEEN = len(CLASSES)

    def __init__(self, definition: dict):
        require_supported(definition)
        added_tokens = sorted(
            definition["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._stand_ins = {
            token["content"]: chr(FIRST_SPECIAL + index)
            for index, token in enumerate(added_tokens)
        }
        self._special = re.compile("|".join(map(re.escape, self._stand_ins)) or "(?!)")
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(
            definition["model"], [token["id"] for token in added_tokens]
        )
        empty_definition = json.loads(Tokenizer(models.BPE()).to_str())
        steps = {step: definition[step] for step in ("normalizer", "pre_tokenizer")}
        self._rules = Tokenizer.from_str(json.dumps(empty_definition | steps))
        # Lookup tables by code point: the normalised form, its character class, and whether
        # normalisation can depend on neighbouring characters.
        self._folded = np.arange(sys.maxunicode + 1, dtype=np.int32)
        self._classes = np.full(sys.maxunicode + 1, self._UNSEEN, np.uint8)
        self._unstable = np.zeros(sys.maxunicode + 1, bool)
        self._classes[FIRST_SPECIAL : FIRST_SPECIAL + len(added_tokens)] = ALONE

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        _, counts = self._run(words.dictionary)
        return np.diff(lengths_to_offsets(counts.take(words.indices))[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        path, counts = self._run(words.dictionary)
        starts = lengths_to_offsets(counts).take(words.indices)
        counts = counts.take(words.indices)
        return (
            self._merger.emitted(path).take(expand_ranges(starts, counts)),
            lengths_to_offsets(counts)[offsets],
        )

    def _run(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words`` and return the merger's transition path and per-word token counts."""
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
        lines = self._special.sub(lambda match: self._stand_ins[match[0]], lines)
        codes, line_ends = self._code_points(lines)
        if len(unstable := np.flatnonzero(self._unstable.take(codes))):
            lines = lines.split("\n")
            for row in np.unique(np.searchsorted(line_ends, unstable)).tolist():
                lines[row] = re.sub("[^\ud800-\udfff]+", self._normalise, lines[row])
            codes, line_ends = self._code_points("\n".join(lines))
        classes = self._classes.take(codes)
        is_piece_end = self._splitter.piece_ends(classes)
        piece_starts = np.flatnonzero(np.roll(is_piece_end, 1) & (classes != BLANK))
        path = self._merger.run(
            self._folded.take(codes) * 2 + is_piece_end, piece_starts
        )
        token_offsets = lengths_to_offsets(np.asarray(self._merger.counts).take(path))
        return path, np.diff(token_offsets[line_ends], prepend=0)

    def _normalise(self, match: re.Match) -> str:
        return self._rules.normalizer.normalize_str(match[0])

    def _code_points(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(lines.encode("utf-32-le", "surrogatepass"), "<i4").astype(
            np.intp
        )
        for code in np.unique(
            codes[self._classes.take(codes) == self._UNSEEN]
        ).tolist():
            self._learn(chr(code))
        return codes, np.flatnonzero(codes == ord("\n"))

    def _learn(self, char: str) -> None:
        """Classify a character by the tokenizer's Unicode tables, which may differ from Python's."""
        code, normalised = ord(char), self._rules.normalizer.normalize_str(char)
        is_jamo = 0x1100 <= code <= 0x11FF
        if (
            len(normalised) != 1
            or is_jamo
            or unicodedata.category(char) in ("Mn", "Mc", "Cn")
        ):
            self._unstable[code], normalised = True, char
        pieces_alone, pieces_after_letter, pieces_doubled = (
            len(self._rules.pre_tokenizer.pre_tokenize_str(prefix + normalised))
            for prefix in ("", "a", normalised)
        )
        if not pieces_alone:
            kind = BLANK
        elif pieces_after_letter == 1:
            kind = LETTER
        else:
            kind = SYMBOL if pieces_doubled == 1 else ALONE
        self._folded[code], self._classes[code] = ord(normalised), NAMED_CLASSES.get(
            normalised, kind
        )


# Settings that a tokenizer's JSON must have for the transducers to reproduce its output.
SUPPORTED_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
    "model": {
        "type": "BPE",
        "dropout": None,
        "continuing_subword_prefix": None,
        "ignore_merges": False,
    },
}
SPECIAL_TOKEN_CONFIG = {"single_word": False, "normalized": False}


def require_supported(definition: dict) -> None:
    expected = SUPPORTED_CONFIG | {
        "added_tokens": [SPECIAL_TOKEN_CONFIG] * len(definition["added_tokens"])
    }
    for section, settings in expected.items():
        if not _matches_config(definition.get(section), settings):
            raise ValueError(
                f"cannot compile this tokenizer: its {section} must be like {settings}"
            )


def _matches_config(found: object, wanted: object) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return all(
            _matches_config(found.get(name), value) for name, value in wanted.items()
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_matches_config, found, wanted))
    return found == wanted or not (found or wanted)
