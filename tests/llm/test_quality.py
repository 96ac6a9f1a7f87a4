"""Quality counts against a direct count, and verdicts on clear cases."""

from __future__ import annotations

import random
import re
import string

from edgescore.llm.quality import good_documents, quality_rules


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(make_docs, sentence):
    noise = "".join(random.Random(1).choices(string.ascii_letters + string.digits + "+/", k=3000))
    texts = [sentence(1, 300), None, "", " \n\t", "a b c", "same line\n" * 30, sentence(2, 40) + "\n\n" + sentence(2, 40),
             "é# $ü |x| <b>\nq\nq\n", "one two three four five " * 3,
             " ".join(noise[i:i + 200] for i in range(0, 3000, 200)), sentence(3, 5000)]
    rows = {r["doc_id"]: r for r in quality_rules(make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        count = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert count == expected(text)
        assert r["base_failed"] == (count[0] < 10 or 100 * count[4] > 20 * count[0])
    assert [i for i in rows if rows[i]["kept"]] == [0, 10]
    assert good_documents(make_docs([(1, texts[0]), (2, None)])).count() == 1
    assert quality_rules(make_docs([])).count() == 0


def test_spoiled_stretches_do_not_hide_in_long_texts(make_docs, sentence):
    # Made-up noise: encoded-looking lines and a rule line, each about two fifths of the text.
    rng = random.Random(4)
    encoded = "\n".join("".join(rng.choices(string.ascii_letters + string.digits + "+/", k=76)) for _ in range(260))
    start, end = sentence(5, 2500), sentence(6, 2500)
    texts = [f"{start}\n{end}", f"{start}\n{encoded}\n{end}", f"{start}\n{'-=' * 10_000}\n{end}",
             "\n".join(f"{sentence(100 + i, 18)}\n{line}" for i, line in enumerate(encoded.split("\n")))]
    assert [r["doc_id"] for r in good_documents(make_docs(list(enumerate(texts)))).collect()] == [0]
