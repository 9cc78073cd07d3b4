"""Token counts against files whose documents are known."""

import os
import random

import numpy as np
import pytest

from shopfloor.llm.token_counts import count_tokens


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 7), (2, 100_000)])
def test_documents_across_blocks(spark, tmp_path, id_bytes, block_tokens):
    rng = random.Random(id_bytes + block_tokens)
    expected = []
    for name in range(5):
        lengths = [rng.choice([0, 0, 1, 5, 40]) for _ in range(name * 4)]
        ids = [x for n in lengths for x in [*(rng.randrange(9) for _ in range(n)), 9]]
        closed = [True] * len(lengths)
        if name in (2, 3):
            ids += [1] * (10 * name)
            lengths, closed = [*lengths, 10 * name], [*closed, False]
        np.array(ids, f"<u{id_bytes}").tofile(os.path.join(tmp_path, f"{name}.bin"))
        starts = np.cumsum([0, *(n + 1 for n in lengths)]).tolist()
        expected += [(f"{name}.bin", i, s, n, c) for i, (s, n, c) in enumerate(zip(starts, lengths, closed))]
    rows = count_tokens(spark, str(tmp_path), end_id=9, id_bytes=id_bytes, block_tokens=block_tokens).collect()
    assert sorted((os.path.basename(r.path), r.document, r.start, r.n_tokens, r.closed) for r in rows) == expected


def test_file_that_ends_within_an_id(spark, tmp_path):
    (tmp_path / "odd.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within an id"):
        count_tokens(spark, str(tmp_path), end_id=9).collect()
