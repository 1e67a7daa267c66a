import base64
import collections
import hashlib
import hmac
import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from buzzlens.functions.fernet import decrypt_column, encrypt_column, verify_column
from buzzlens.plans import protect
from buzzlens.sinks.versions import VersionedTables
from compare import assert_same_rows

# A key made up for the tests.
KEY = base64.urlsafe_b64encode(bytes(range(32))).decode()
OTHER = base64.urlsafe_b64encode(bytes(range(1, 33))).decode()


def _check_token(token: str, plain: str, key: str = KEY):
    raw = base64.urlsafe_b64decode(token)
    k = base64.urlsafe_b64decode(key)
    assert raw[0] == 0x80
    assert hmac.compare_digest(hmac.new(k[:16], raw[:-32], hashlib.sha256).digest(), raw[-32:])
    if shutil.which("openssl"):
        iv, ct = raw[9:25], raw[25:-32]
        out = subprocess.run(
            ["openssl", "enc", "-d", "-aes-128-cbc", "-K", k[16:].hex(), "-iv", iv.hex()],
            input=ct,
            capture_output=True,
            check=True,
        ).stdout
        assert out.decode() == plain


def test_tokens_verify_and_differ(spark):
    ids = ["1750000000000000001", "1750000000000000001", "007", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    out = df.select("id", encrypt_column(F.col("id"), KEY).alias("tok")).collect()
    toks = [r.tok for r in out if r.id is not None]
    assert len(set(toks)) == 3
    assert out[3].tok is None
    for r in out[:3]:
        assert len(r.tok) == (120 if len(r.id) == 19 else 100)
        _check_token(r.tok, r.id)


def test_tokens_inside_when_are_valid(spark):
    df = spark.range(300).select(F.col("id").cast("string").alias("id"))
    tok = F.when(F.col("id") != "x", encrypt_column(F.col("id"), KEY))
    rows = df.select("id", tok.alias("tok")).collect()
    for r in rows[:50]:
        _check_token(r.tok, r.id)
    back = df.select("id", tok.alias("tok")).select("id", decrypt_column(F.col("tok"), KEY).alias("p"))
    assert back.where(F.col("p").isNull() | (F.col("p") != F.col("id"))).count() == 0


def test_wrong_key_or_tampering_fails(spark):
    df = spark.createDataFrame([("123",)], "id string").select(encrypt_column(F.col("id"), KEY).alias("t"))
    tampered = F.concat(F.substring("t", 1, 60), F.when(F.substring("t", 61, 1) == "A", "B").otherwise("A"), F.substring("t", 62, 200))
    r = df.select(
        verify_column(F.col("t"), KEY).alias("ok"),
        verify_column(F.col("t"), OTHER).alias("wrong"),
        verify_column(tampered, KEY).alias("bad"),
        decrypt_column(F.col("t"), OTHER).alias("p"),
    ).collect()[0]
    assert (r.ok, r.wrong, r.bad, r.p) == (True, False, False, None)


def test_missing_key_fails(spark, sf0001):
    with pytest.raises(ValueError):
        protect.protect_tweets(spark, sf0001)


def test_protect_table(spark, sf0001):
    src = spark.read.parquet(os.path.join(sf0001, "tweets.parquet"))
    out = protect.protect_tweets(spark, sf0001, key=KEY)
    assert out.columns == src.columns
    rows = out.select(
        "full_text",
        decrypt_column(F.col("id_str"), KEY).alias("id"),
        decrypt_column(F.col("conversation_id_str"), KEY).alias("conv"),
    ).collect()
    orig = src.select("full_text", "id_str", "conversation_id_str").collect()
    expected = collections.Counter(
        (r.full_text.replace("'", '"') if r.full_text is not None else None, r.id_str, r.conversation_id_str)
        for r in orig
    )
    assert collections.Counter((r.full_text, r.id, r.conv) for r in rows) == expected
    assert out.where(F.col("full_text").contains("'")).count() == 0


EVENT_LOG_JOB = """
import sys
from pyspark.sql import SparkSession
from buzzlens.plans.protect import KEY_FILE_CONF, protect_tweets, run_rotation
from buzzlens.sinks.versions import VersionedTables

spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.compress", "false")
    .config("spark.eventLog.dir", sys.argv[1])
    .getOrCreate()
)
spark.conf.set(KEY_FILE_CONF, sys.argv[3])
protected = protect_tweets(spark, sys.argv[2])
protected.write.parquet(sys.argv[4] + "/protected")
old, new = open(sys.argv[3]).read().split()[0], sys.stdin.read()
moved = run_rotation(VersionedTables(spark, sys.argv[4] + "/tables"), spark.read.parquet(sys.argv[4] + "/protected"), old, new)
assert moved.count() == protected.count()
spark.stop()
"""


def test_event_log_lacks_the_keys(tmp_path, sf0001):
    keys = [base64.urlsafe_b64encode(os.urandom(32)).decode() for _ in range(2)]  # made up for this test
    (tmp_path / "key").write_text(keys[0] + "\n")
    (tmp_path / "logs").mkdir()
    command = [sys.executable, "-c", EVENT_LOG_JOB, str(tmp_path / "logs"), sf0001, str(tmp_path / "key"), str(tmp_path)]
    subprocess.run(command, input=keys[1], text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    logs = [path.read_text() for path in (tmp_path / "logs").rglob("*") if path.is_file() and not path.name.endswith(".crc")]
    assert any("SparkListenerSQLExecutionStart" in log for log in logs)
    forms = []
    for key in keys:
        raw = base64.urlsafe_b64decode(key)
        # The pads of the signature are the signing key in another form.
        binary = [raw[:16], raw[16:], *(bytes(b ^ pad for b in raw[:16]) for pad in (0x36, 0x5C))]
        forms += [key, *(part.hex() for part in binary), *(base64.b64encode(part).decode()[:20] for part in binary)]
    assert not any(form.lower() in log.lower() for form in forms for log in logs)


def test_rotation_moves_verified_rows_and_sets_others_aside(spark, sf0001, scratch):
    tweets = spark.read.parquet(os.path.join(sf0001, "tweets.parquet"))
    protect.protect(tweets, KEY).write.parquet(scratch + "/old")
    old = spark.read.parquet(scratch + "/old")
    # Made up: rows whose token was damaged, cut short, or protected with another key.
    damaged = old.limit(30).withColumn("id_str", F.concat(F.substring("id_str", 1, 70), F.lit("AAAA"), F.substring("id_str", 75, 99)))
    short = old.limit(5).withColumn("user_id_str", F.lit("gA"))
    foreign = protect.protect(tweets.limit(20), OTHER)
    bad = damaged.union(short).union(foreign)
    bad.write.parquet(scratch + "/bad")
    tables = VersionedTables(spark, scratch + "/tables")
    moved = protect.run_rotation(tables, old.union(spark.read.parquet(scratch + "/bad")), KEY, OTHER)
    count = lambda df: collections.Counter(map(tuple, df.collect()))
    assert count(protect.revealed(moved, OTHER)) == count(protect.replace_quotes(tweets))
    assert count(tables.read(protect.UNVERIFIED)) == count(spark.read.parquet(scratch + "/bad"))
    assert protect.revealed(moved, KEY).where("id_str IS NOT NULL").count() == 0
    with pytest.raises(ValueError):
        protect.run_rotation(tables, old, KEY, KEY)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_leaks_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = assert_same_rows(protect.protection_leaks(spark, tables_dir), tables_dir, protect.PROTECTION_LEAKS_SQL)
    assert len(rows) == 21
