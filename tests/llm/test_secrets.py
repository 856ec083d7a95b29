"""Secret scans against Python's own regular expressions.

Every credential here is made up for the test.
"""

import random
import re
import string

from municast.llm import secrets
from pyspark.sql import functions as F

TEXTS = [
    None, "", "nothing here", 'password = "hunter2222" and token:abc token: abcdef', "API_KEY=xyzxyz;apikey : 'q1w2e3'",
    "secret=token:abcdefgh", "éü AKIA" + "Z9" * 10 + " AKIA12 AKIA" + "Q" * 15, "deadbeef" * 3 + " " + "a" * 23 + " " + "0f" * 40,
    "日本 passwd=" + "ab12" * 9 + "\nPASSWORD: x", "token=" + "deadbeef" * 4,
]


def brute(text):
    text = text or ""
    assign = re.finditer(secrets.ASSIGN.removeprefix("(?i)"), text, re.I | re.A)
    spans = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_rule_spans(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in secrets.scan(df).select("doc_id", secrets.listed(F.col("base")).alias("s")).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_models_tell_random_strings_from_words(spark):
    words = ["internationalization", "counterrevolutionary", "Misunderstandingsabout", "telecommunicationsand"]
    draw = random.Random(5)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=24)) for _ in range(400)]
    samples = spark.createDataFrame([(w, False) for w in words] * 50 + [(k, True) for k in keys] + [(None, True)], "token string, random boolean")
    model = secrets.train(samples)
    text = "see communicationsrevolution or Z9x7Vb5Kq3Lt1Rw8Yp6N here; token=Z9x7Vb5Kq3Lt1Rw8Yp6N"
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = secrets.find_secrets(secrets.scan(df), model)
    rows = {r.doc_id: r for r in found.select("doc_id", secrets.listed(F.col("spans")).alias("s"), secrets.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    at = text.index("Z9x7")
    assert rows[1].s == f"random:{at}:{at + 20},assign:{text.index('token=')}:{len(text)}"
    assert rows[1].t == "see communicationsrevolution or [secret] here; [secret]"
    assert rows[2].s == "" and rows[2].t is None


def test_redaction_joins_overlapping_spans(spark):
    df = spark.createDataFrame([(1, "a token=" + "deadbeef" * 4 + " b")], "doc_id long, text string")
    out = secrets.find_secrets(secrets.scan(df), [0.0] * secrets.WIDTH**2)
    assert out.select(secrets.redact(F.col("text"), F.col("spans"))).first()[0] == "a [secret] b"


def test_empty_table(spark):
    scanned = secrets.scan(spark.createDataFrame([], "doc_id long, text string"))
    model = secrets.train(secrets.labelled_tokens(scanned))
    assert secrets.find_secrets(scanned, model).count() == 0
