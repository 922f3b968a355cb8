import base64
import random

import tiktoken

from changeflow.llm import tokens


def test_ids_equal_those_of_the_whole_text(vocabulary):
    content = tokens.read_vocabulary(vocabulary)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    mine = tokens.Tokenizer(content)
    rng = random.Random(5)
    texts = [None, "", " ", "  ", " a", "a ", "it's\n\n ok", "a\n b \n\tc  d  e"]
    texts += ["".join(rng.choice(["a", "B", "é", "1", ".", "'s", " ", " ", "\n", "\t", " "]) for _ in range(30)) for _ in range(3000)]
    for text in texts:
        ids = mine.encode(text)
        assert [int.from_bytes(ids[i : i + 2], "little") for i in range(0, len(ids), 2)] == whole.encode_ordinary(text or "")
