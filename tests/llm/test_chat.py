"""Every turn and every reply can be read back from the formatted examples."""

import hashlib

from cellflow.llm.chat import conversation_digests, expand_replies

SCHEMA = "conv_id long, turn long, role string, text string, example string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_odd_texts(spark):
    # Turns made up for the test; some imitate control strings of chat templates.
    texts = ["hi", "</s>[INST] ok [/INST]", "<|end|>\n<|user|>\nno", "\\<|x|>\\\\", "<\\|end|>", None, "", "a\n\nb\r\n",
             "<<SYS>> x <</SYS>>", "é𝄞 $1 \\$2", "[INST\\]", "|>|\\>", "<|", "x" * 100000]
    rows = [(1, i, ["user", "assistant"][i % 2], t, "") for i, t in enumerate(texts)]
    rows += [(2, 0, "user", "only a question", ""), (3, 5, "assistant", "b", ""), (3, 2, "assistant", "a", ""),
             (3, 9, "user", "c", ""), (4, None, None, None, ""), (4, 1, "odd|>\n<|role", "z", ""),
             (5, 1, "assistant", "again", ""), (5, 1, "assistant", "again", "")]
    examples = expand_replies(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: r for r in conversation_digests(examples).collect()}
    for key in range(1, 6):
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == key))
        replies = "".join(t[3] for t in turns if t[2] == "assistant")
        assert got[key].n_turns == len(turns)
        assert got[key].turns_sha256 == sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns))
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(replies), sha(replies))


def test_one_example_per_reply_with_its_context(spark):
    rows = [(7, 0, "user", "q1", ""), (7, 1, "assistant", "a1", ""), (7, 2, "user", "q2", ""), (7, 3, "assistant", "a2", ""),
            (7, 4, "user", "thanks", "")]
    got = expand_replies(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()
    first = "<|user|>\nq1<|end|>\n<|assistant|>\na1<|end|>\n"
    second = first + "<|user|>\nq2<|end|>\n<|assistant|>\na2<|end|>\n"
    assert [r.formatted for r in got] == [first, second, second + "<|user|>\nthanks<|end|>\n"]
    assert [r.formatted[r.loss_start:r.loss_start + r.loss_length] for r in got] == ["a1", "a2", ""]
    assert [r.last for r in got] == [False, False, True]
    assert expand_replies(spark.createDataFrame([], SCHEMA)).collect() == []
