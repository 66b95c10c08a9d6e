"""BPE merging and decoding, implemented as queries on a task-local DuckDB database.

Every byte of a word starts as a row with its position. Each iteration of a recursive query joins
adjacent token pairs to the merge table and merges each word's leftmost lowest-rank pair, until no
mergeable pairs remain.

Each iteration scans all rows of a word, so an n-byte word costs O(n^2). Long words are therefore
encoded in chunks and spliced together. The result is exact: a token sequence is the encoding of its
bytes if and only if every adjacent token pair is the encoding of its own bytes. (The first merge
across a token boundary would also occur if those two tokens were encoded in isolation.)
"""

from collections.abc import Generator, Iterable, Sequence
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 64
ROWS_AT_ONCE = 2**18

MERGE_TABLE_SQL = """
    WITH splits AS (SELECT id, hex, unnest(range(2, strlen(hex), 2)) AS cut FROM tokens)
    SELECT head.id AS token, tail.id AS next_token, splits.id AS merged
    FROM splits
    JOIN tokens head ON head.hex = splits.hex[:cut]
    JOIN tokens tail ON tail.hex = splits.hex[cut + 1:]
"""
# Each row covers the byte range [`start`, `stop`), with both offsets below 2^16. A token's id is
# its rank, so a word's minimum `choice` identifies its leftmost lowest-rank pair. The pair's left
# row is dropped and its right row becomes the merged token.
MERGE_WORDS_SQL = """
    WITH RECURSIVE symbols(word, start, stop, token, next_token, is_final) AS (
        SELECT word, start, start + 1, token, next_token, false FROM spelled
        UNION ALL
        (
            WITH unfinished AS (FROM symbols WHERE NOT is_final),
            least AS (
                SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS choice
                FROM unfinished JOIN merges USING (token, next_token)
                GROUP BY word
            ),
            chosen AS (
                SELECT word, (choice >> 32)::INTEGER AS merged,
                       (choice >> 16 & 65535)::INTEGER AS left_start,
                       (choice & 65535)::INTEGER AS right_start
                FROM least
            )
            SELECT word,
                   if(start = right_start, left_start, start),
                   stop,
                   if(start = right_start, merged, token),
                   if(stop = left_start, merged, next_token),
                   merged IS NULL
            FROM unfinished LEFT JOIN chosen USING (word)
            WHERE start IS DISTINCT FROM left_start
        )
    )
    SELECT word, token FROM symbols WHERE is_final ORDER BY word, start
"""
DECODE_TEXTS_SQL = """
    SELECT text, unhex(string_agg(hex, '' ORDER BY position)), count(*)
    FROM encoded JOIN tokens USING (id)
    GROUP BY text
"""

Tokens = list[int]
# A coroutine that splices a long word. It yields byte spans that must be encoded before it resumes.
_SpliceGenerator = Generator[bytes, None, object]


class MergeTables:
    """A vocabulary and its merge table in a single-threaded, in-memory DuckDB database."""

    def __init__(self, ranks: dict[bytes, int]):
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ids = pa.array(ranks.values(), pa.int32())
        self._database.register("ranks", pa.table({"id": ids, "bytes": list(ranks)}))
        self._database.execute(
            "CREATE TABLE tokens AS SELECT id, hex(bytes) AS hex FROM ranks"
        )
        self._database.execute(f"CREATE TABLE merges AS {MERGE_TABLE_SQL}")

    def merge(self, words: Sequence[bytes]) -> list[Tokens]:
        """Return the token ids of each word after all BPE merges. Words must be non-empty."""
        short_words = [word for word in words if len(word) <= PIECE_BYTES]
        if len(short_words) == len(words):
            return self._merge_short(words)
        cache = dict(zip(short_words, self._merge_short(short_words)))
        self._merge_long([word for word in words if word not in cache], cache)
        return [cache[word] for word in words]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes.

        A null list yields empty bytes. A null or unknown id raises `ValueError`.
        """
        flat_ids = pc.list_flatten(ids)
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        text_ids = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        parts: list[list[bytes]] = [[] for _ in lengths]
        for offset in range(0, len(flat_ids), ROWS_AT_ONCE):
            batch = slice(offset, offset + ROWS_AT_ONCE)
            position = np.arange(len(text_ids[batch]), dtype=np.int32)
            rows = pa.table(
                {"text": text_ids[batch], "position": position, "id": flat_ids[batch]}
            )
            decoded = (
                self._database.register("encoded", rows)
                .execute(DECODE_TEXTS_SQL)
                .fetchall()
            )
            if sum(n_matched for _, _, n_matched in decoded) < len(rows):
                raise ValueError("an id is not in the vocabulary")
            for text_id, part, _ in decoded:
                parts[text_id].append(part)
        return list(map(b"".join, parts))

    def _merge_short(self, words: Sequence[bytes]) -> list[Tokens]:
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        if lengths.sum() > ROWS_AT_ONCE and len(words) > 1:
            middle = len(words) // 2
            return self._merge_short(words[:middle]) + self._merge_short(words[middle:])
        if not words:
            return []
        token = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word_id = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ends = np.cumsum(lengths, dtype=np.int32)
        start = np.arange(len(token), dtype=np.int32) - (ends - lengths)[word_id]
        next_token = np.roll(token, -1)
        next_token[ends - 1] = -1
        rows = pa.table(
            {"word": word_id, "start": start, "token": token, "next_token": next_token}
        )
        result = (
            self._database.register("spelled", rows)
            .execute(MERGE_WORDS_SQL)
            .fetchnumpy()
        )
        tokens = result["token"].tolist()
        bounds = np.cumsum(np.bincount(result["word"])).tolist()
        return [tokens[begin:end] for begin, end in pairwise([0, *bounds])]

    def _merge_long(self, words: Sequence[bytes], cache: dict[bytes, Tokens]) -> None:
        """Encode long words in chunks, adding the words and all intermediate spans to `cache`."""
        chunks = [
            [
                word[offset : offset + PIECE_BYTES]
                for offset in range(0, len(word), PIECE_BYTES)
            ]
            for word in words
        ]
        self._look_up(chain.from_iterable(chunks), cache)
        # Warm the cache by splicing all adjacent chunk pairs in a few large queries. This covers
        # most spans the left-to-right pass needs; the remaining misses come from repetitive runs.
        chunk_pairs = set(chain.from_iterable(map(pairwise, chunks)))
        self._run([self._splice([], pair, cache) for pair in chunk_pairs], cache)
        results: list[Tokens] = [[] for _ in words]
        self._run([self._splice(*args, cache) for args in zip(results, chunks)], cache)
        cache.update(zip(words, results))

    def _splice(
        self, output: Tokens, chunks: Iterable[bytes], cache: dict[bytes, Tokens]
    ) -> _SpliceGenerator:
        """Append each chunk's tokens to `output`, re-encoding a window around the boundary.

        The window doubles until the token pairs at both of its edges are unchanged by re-encoding.
        """

        def reencode(tokens: Tokens) -> _SpliceGenerator:
            span = b"".join(map(self._spelling.get, tokens))
            if span not in cache:
                yield span
            return cache[span]

        def is_stable(left: Tokens, right: Tokens) -> _SpliceGenerator:
            return (
                not (left and right)
                or (yield from reencode(left + right)) == left + right
            )

        for chunk in chunks:
            chunk_tokens, radius = cache[chunk], 1
            while True:
                start = max(len(output) - radius, 0)
                window = yield from reencode(output[start:] + chunk_tokens[:radius])
                left_stable = yield from is_stable(
                    output[max(start - 1, 0) : start], window[:1]
                )
                if left_stable and (
                    yield from is_stable(window[-1:], chunk_tokens[radius : radius + 1])
                ):
                    break
                radius *= 2
            output[start:] = window + chunk_tokens[radius:]

    def _run(
        self, coroutines: list[_SpliceGenerator], cache: dict[bytes, Tokens]
    ) -> None:
        """Advance the coroutines in lockstep, batching their cache misses into one query."""
        while pending := {
            coro: span for coro in coroutines if (span := next(coro, None))
        }:
            self._look_up(pending.values(), cache)
            coroutines = list(pending)

    def _look_up(self, spans: Iterable[bytes], cache: dict[bytes, Tokens]) -> None:
        distinct_spans = list(set(spans))
        cache.update(zip(distinct_spans, self._merge_short(distinct_spans)))
