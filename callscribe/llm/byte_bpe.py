"""Byte-level BPE: encode texts to token ids by a table of ranks, and decode ids back to bytes.

Texts are first cut into pre-tokens, as by this pattern, tried from left to right::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs. Each code point gets a class from a table. Most cuts follow from the
classes of neighbouring code points; whether an apostrophe opens a contraction (``'s``) depends on
all that precedes it. That is a machine of four states: every code point is a function from states
to states, and composing functions is associative, so the state before every code point comes from
one scan over arrays instead of a loop over characters. Distinct pre-tokens are merged once.
"""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscribe.llm.text_arrays import SliceEncoder, by_chunk, flat_text, gather, ship_file

# Classes of code points. Contractions are apostrophes that one or two fixed letters follow.
LETTER, NUMBER, OTHER, SPACE, WHITE, SHORT_CONTRACTION, LONG_CONTRACTION = range(7)

# States before a code point: within a run of symbols (or after a space that joins the next
# run), where a new token may start, and with one or two letters of a contraction to come.
RUNNING, FRESH, ONE_TO_COME, TWO_TO_COME = range(4)

#: Code points with the White_Space property, besides the plain space.
_WHITE_SPACE = (*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def _function(*after: int) -> int:
    """A function from the four states to states, packed in a byte: where each state leads."""
    return sum(state << 2 * k for k, state in enumerate(after))


_STEP = np.array(
    [
        _function(FRESH, FRESH, FRESH, ONE_TO_COME),  # letter
        _function(FRESH, FRESH, FRESH, FRESH),  # number
        _function(RUNNING, RUNNING, RUNNING, RUNNING),  # other
        _function(RUNNING, RUNNING, RUNNING, RUNNING),  # space
        _function(FRESH, FRESH, FRESH, FRESH),  # white
        _function(RUNNING, ONE_TO_COME, RUNNING, RUNNING),  # apostrophe of 's
        _function(RUNNING, TWO_TO_COME, RUNNING, RUNNING),  # apostrophe of 're
    ],
    np.uint8,
)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The class of each code point, and for functions f and g at ``f << 8 | g``: first f, then g."""
    first = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    first[list(_WHITE_SPACE)] = WHITE
    first[0x20] = SPACE
    f, g = np.divmod(np.arange(1 << 16), 256)
    both = np.zeros(1 << 16, np.int64)
    for state in range(4):
        both |= (g >> 2 * ((f >> 2 * state) & 3) & 3) << 2 * state
    return first, both.astype(np.uint8)


def _running_composition(steps: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """At each place, the composition of all functions up to and including it.

    Rows of ``width`` functions are scanned side by side; the rows' totals are scanned in turn.
    """
    if len(steps) <= width:
        out, total = np.empty_like(steps), _function(0, 1, 2, 3)
        for k, step in enumerate(steps):
            out[k] = total = compose[int(total) << 8 | int(step)]
        return out
    rows = -(-len(steps) // width)
    padded = np.full(rows * width, _function(0, 1, 2, 3), np.uint8)
    padded[: len(steps)] = steps
    across = np.ascontiguousarray(padded.reshape(rows, width).T)
    for k in range(1, width):
        across[k] = compose[across[k - 1].astype(np.uint16) << 8 | across[k]]
    before = np.concatenate([[_function(0, 1, 2, 3)], _running_composition(across[-1], compose)[:-1]]).astype(np.uint16)
    return np.ascontiguousarray(compose[before << 8 | across].T).reshape(-1)[: len(steps)]


def pre_token_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets where the pre-tokens of all texts begin, and the end of the last."""
    if not len(data):
        return np.zeros(1, np.int64)
    classes, compose = _tables()
    at = np.flatnonzero((data & 0xC0) != 0x80)  # where code points begin
    code = data[at].astype(np.int32)
    wide = np.flatnonzero(code >= 0xC0)
    if len(wide):
        tail = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32) & 0x3F
        p, lead = at[wide], code[wide]
        two = (lead & 0x1F) << 6 | tail[p + 1]
        three = (lead & 0x0F) << 12 | tail[p + 1] << 6 | tail[p + 2]
        four = (lead & 0x07) << 18 | tail[p + 1] << 12 | tail[p + 2] << 6 | tail[p + 3]
        code[wide] = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, np.minimum(four, 0x10FFFF)))
    kind = classes[code]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets[:-1]] = True
    opens = opens[at]  # first code points of the texts
    last = np.append(opens[1:], True)

    symbol = kind.copy()
    mark = np.flatnonzero((code == ord("'")) & ~last)
    padded = np.append(code, (0, 0))
    one, two = padded[mark + 1], np.where(last[np.minimum(mark + 1, len(last) - 1)], 0, padded[mark + 2])
    symbol[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbol[mark[pairs]] = LONG_CONTRACTION

    steps = _STEP[symbol]
    start = steps[opens] >> 2 * FRESH & 3  # a text's first code point forgets what came before
    steps[opens] = start * 0b01010101
    after = _running_composition(steps, compose) & 3
    state = np.concatenate([[FRESH], after[:-1]])
    state[opens] = FRESH

    white = (kind == SPACE) | (kind == WHITE)
    behind = np.concatenate([[OTHER], kind[:-1]])
    white_behind = np.concatenate([[False], white[:-1]])
    closed = np.concatenate([[False], state[:-1] == ONE_TO_COME])
    follows = np.append(white[1:], True) | last  # white space or the end comes next
    cut = np.where(
        white,
        ~white_behind | ~follows,
        np.where(white_behind, behind != SPACE, (state < ONE_TO_COME) & (closed | (kind != behind))),
    )
    return np.append(at[cut | opens], len(data))


@lru_cache(2)
def _coder(name: str):
    """The encoder of the shipped rank file, and every token's bytes as one buffer with offsets."""
    import tiktoken

    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    # The pattern takes a whole pre-token: only the merging of pairs is left to the library.
    merge = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    encoder = SliceEncoder(lambda words: [merge(w.decode("utf-8", "surrogateescape")) for w in words])
    return encoder, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode(texts: pa.Array, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and the number of ids before each text's start."""
    data, offsets = flat_text(texts)
    cuts = pre_token_cuts(data, offsets)
    ids, before = _coder(name)[0](data, cuts)
    return ids, before[np.searchsorted(cuts, offsets)]


def decode(ids: np.ndarray, bounds: np.ndarray, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the ids stand for, and the offsets in them that belong to ``bounds``."""
    _, tokens, starts, lengths = _coder(name)
    return gather(tokens, starts[ids], lengths[ids]), np.concatenate([[0], np.cumsum(lengths[ids])])[bounds]


def encode_texts(df: DataFrame, text: Column, rank_file: str, name: str = "ids") -> DataFrame:
    """Add ``name``: the token ids of ``text`` as array<int>. Null and empty texts have no ids."""
    shipped = ship_file(df.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        def part(some: pa.Array) -> pa.Array:
            ids, bounds = encode(some, shipped)
            return pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))

        return by_chunk(texts, pa.list_(pa.int32()), part)

    return df.withColumn(name, ids_of(text))


def decode_ids(df: DataFrame, ids: Column, rank_file: str, name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes that ``ids`` (array<int>) stand for. A null array gives no bytes."""
    shipped = ship_file(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([]) if lists.null_count else lists
        data, bounds = decode(lists.flatten().to_numpy(), _list_bounds(lists), shipped)
        return pa.array([data[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())

    return df.withColumn(name, bytes_of(ids))


def _list_bounds(lists: pa.Array) -> np.ndarray:
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return bounds - bounds[0]


def round_trip_digests(df: DataFrame, text: Column, rank_file: str) -> DataFrame:
    """Encode ``text``, decode the ids again, and add digests of both in place of the long values.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded bytes). Null counts as an empty text.
    """
    shipped = ship_file(df.sparkSession, rank_file)
    fields = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digests(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        view = memoryview(np.ascontiguousarray(values)).cast("B")
        size = values.itemsize
        return pa.array([hashlib.sha256(view[a * size : b * size]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)], pa.string())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests_of(texts: pa.Array) -> pa.Array:
        def part(some: pa.Array) -> pa.Array:
            ids, bounds = encode(some, shipped)
            decoded, ends = decode(ids, bounds, shipped)
            return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), digests(ids.astype("<u4"), bounds), digests(decoded, ends)], fields=list(fields))

        return by_chunk(texts, fields, part)

    return df.withColumn("_digests", digests_of(text)).select(*df.columns, "_digests.*")
