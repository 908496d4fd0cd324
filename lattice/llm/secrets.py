"""Finding and removing secrets such as access tokens in documents.

Candidates are values assigned to a name like ``password`` or ``token``, whatever
their length and characters, passwords in URLs, and long runs of letters, digits
and ``+/_-`` anywhere. A random forest removes the false ones: checksums, numbers, paths, identifiers
and placeholders. It looks at a candidate's length, changes between kinds of
characters, share of dictionary words, place in a path and neighbouring words.
The trained trees are written out as conditions on columns, so documents are
judged where they are, without a shuffle or Python.

Null and empty texts have no findings. Repeated rows get equal findings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattice.llm.columns import set_apart

#: A name that holds secrets, with the sign that assigns a value. The word for the secret stands
#: apart or is set off by its capitals: not the "pass" of "compass" or the "token" of "tokenizer".
NAME = (
    r"(?<![\w.+/\-])[\w.+/\-]*(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:passwor[dt]|passwd|passphrase|pass|pwd|secret|token|api[_\-]?key|access[_\-]?key|private[_\-]?key|credentials?)"
    r"(?![a-z]|(?<=[A-Z])[A-Z])[\w.\-]{0,40}[\"']?[ \t]{0,8}(?:=>|:=|={1,3}|:)[ \t]{0,8}[\"']?"
)
#: Its value: up to the closing quote, or to white space without the punctuation before it. Without
#: quotes, words in small letters, names of variables and rows of stars are none.
VALUE = (
    r"(?<=\")[^\"\\\n]++(?:\\.[^\"\\\n]*+){0,50}(?=\")|(?<=')[^'\\\n]++(?:\\.[^'\\\n]*+){0,50}(?=')"
    r"|(?![a-z\-]+(?:[\s\"',;.)\]}]|$)|[$*<{%])[^\s\"'](?:[^\s\"']*[^\s\"',;.)\]}])?"
)
#: What stands before a candidate is in groups 1 and 3, the candidate in 2, 4 or 5.
CANDIDATE = (
    rf"({NAME})({VALUE})|(://[^\s:/?#@]*:)([^\s/?#]+)(?=@)"
    r"|(?<![A-Za-z0-9+/_\-])([A-Za-z0-9+/_\-]{16,}={0,2})"
)
#: Stands around candidates while a text is taken apart.
MARK = "\x01"
AROUND = 40

#: Common words and syllables of English names in code, paths and prose.
DICTIONARY = (
    "access|account|action|address|admin|android|apache|archive|assets|backup|base|build|cache|class|client|cloud"
    "|code|common|config|content|core|count|data|date|default|demo|device|document|download|example|file|final|from"
    "|get|group|handler|home|http|image|index|input|item|java|lib|linux|list|local|log|main|manager|media|message"
    "|model|module|name|number|object|order|output|page|part|path|placeholder|product|project|python|query|read"
    "|record|report|request|resource|sample|screen|server|service|session|set|share|source|static|string|system"
    "|table|temp|test|text|the|time|type|update|upload|user|value|version|video|view|web|with|your|xxx+|000+"
    "|none|null|true|false|self|required|change|must|and|for|are|not|this|that|env"
)
SECRET_WORDS = r"(?i)(token|secret|passw|passphrase|pass(?![a-z])|pwd|api.?key|access.?key|private.?key|auth|credential|bearer)[^\n]{0,12}$"
HARMLESS_WORDS = r"(?i)(sha\d*|md5|checksum|digest|commit|revision|etag|uuid|guid|hash|order|card|phone|isbn)[^\n]{0,8}$"

FEATURES = (
    "length", "transitions", "digits", "capitals", "hexadecimal", "dictionary", "path", "assigned", "secret_word",
    "harmless_word", "login",
)


def features(found: Column, left: Column, right: Column) -> Column:
    """The forest's view of a candidate between its neighbouring texts."""
    n = F.char_length(found).cast("double")

    def share(pattern: str) -> Column:
        return 1 - F.char_length(F.regexp_replace(found, pattern, "")) / n

    runs = F.regexp_replace(found, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")
    values = (
        n,
        F.char_length(runs) / n,
        share("[0-9]"),
        share("[A-Z]"),
        found.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        share(f"(?i){DICTIONARY}"),
        (F.regexp_count(found, F.lit("/")) + left.rlike(r"[/\\.~]$").cast("int") + right.rlike(r"^[/\\.]\w").cast("int")),
        left.rlike(r"([=:]|=>)\s*[\"']?$").cast("double"),
        left.rlike(SECRET_WORDS).cast("double"),
        left.rlike(HARMLESS_WORDS).cast("double"),
        (left.rlike(r"://[^\s/@]*:$") & right.startswith("@")).cast("double"),
    )
    return F.struct(*[v.cast("double").alias(k) for k, v in zip(FEATURES, values)])


#: Made-up findings to learn from: secret or not, the characters and length of
#: the candidate, a fixed start, and what stands before and after it.
HEX, DIGITS, MIXED = "0123456789abcdef", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
LETTERS, SIGNS = MIXED[:52], MIXED + "0123456789!#$%&*?"
TEMPLATES = (
    (1, HEX, 40, "", 'token = "', '"'),
    (1, HEX, 32, "", "api_key: ", "\n"),
    (1, HEX.upper(), 40, "", 'TOKEN = "', '"!!'),
    (1, HEX, 64, "", "client secret is ", "."),
    (1, MIXED, 20, "", "password='", "'"),
    (1, MIXED, 40, "", 'secret_access_key = "', '"'),
    (1, MIXED, 36, "ghp_", "git clone https://", "@host"),
    (1, MIXED, 32, "sk_live_", "charge with ", " now"),
    (1, MIXED, 44, "", "Authorization: Bearer ", "\n"),
    (1, MIXED, 24, "", "use this to log in: ", " and go on"),
    (1, SIGNS, 11, "", 'password = "', '"'),
    (1, SIGNS, 20, "", "DB_PASSWORD=", "\n"),
    (1, SIGNS, 7, "", "passwd: ", "\n"),
    (1, DIGITS, 4, "hunter", "pwd: ", " "),
    (1, DIGITS, 8, "", "password=", "\n"),
    (1, DIGITS, 3, "adminuser", "password: ", "\n"),
    (1, DIGITS, 3, "adminuser", "password: ", ""),
    (1, DIGITS, 4, "testserver", "passwd = ", " "),
    (1, DIGITS, 2, "userhome", 'password="', '"'),
    (1, LETTERS[26:], 9, "", "password: '", "'"),
    (1, SIGNS, 9, "", "postgres://app:", "@db"),
    (1, LETTERS[26:], 8, "", "https://me:", "@host/"),
    (1, LETTERS, 40, "", 'access_key = "', '"'),
    (1, LETTERS[:26], 16, "AKIA", "access key ", "\n"),
    (0, "s", 1, "acces", "password: ", " to"),
    (0, "g", 1, "strin", "token: ", ","),
    (0, "e", 1, "Non", "password = ", "\n"),
    (0, "e", 1, "th", "the secret: ", " old"),
    (0, "()", 2, "get_password", "password = ", "\n"),
    (0, "d", 1, "your_passwor", 'password = "', '"'),
    (0, "a", 1, "", "Secret: ", " story"),
    (0, "thenrigaosdl", 18, "", "with the ", " of it"),
    (0, "THENRIGAOSDL", 17, "", "with the ", " of it"),
    (0, "THENRIGAOSDL", 27, "", "with the ", " of it"),
    (0, "thenrigaosdl", 27, "", "with the ", " of it"),
    (0, "thenrigaosdl", 5, "/home/user/project/", "see ", "."),
    (0, "thenrigaosdl", 5, "get_default_value_", "call ", "()"),
    (0, HEX, 40, "", "fixed in commit ", " last week"),
    (0, HEX, 64, "", "sha256: ", "\n"),
    (0, HEX, 32, "", "md5 checksum ", " matches"),
    (0, HEX, 12, "550e8400-e29b-41d4-", "uuid=", ","),
    (0, DIGITS, 16, "", "in the words of ", " and the"),
    (0, DIGITS, 16, "", "card number ", "."),
    (0, DIGITS, 20, "", "order = ", ";"),
    (0, DIGITS, 3, "lib/python3/site-packages/module", "see /usr/", ".py"),
    (0, DIGITS, 8, "IMG_upload_final_", "images/", ".jpg"),
    (0, DIGITS, 2, "get_user_by_account_v", "call ", "()"),
    (0, DIGITS, 1, "your-api-token-here-", 'token = "', '"'),
    (0, "x0", 20, "xxxxxxxx0000", 'password = "', '"'),
    (0, "thenrigaosdl", 14, "word2", "with the ", " of it"),
)


def labelled_findings(spark: SparkSession, rows: int = 5000) -> DataFrame:
    """``found, before, after, label``: ``rows`` made-up findings, drawn from ``TEMPLATES``."""
    names = "label int, letters string, size int, start string, before string, after string"
    kinds = F.array(*[F.struct(*[F.lit(v) for v in t]).cast(f"struct<{names.replace(' ', ':').replace(',:', ',')}>") for t in TEMPLATES])
    kind = F.get(kinds, (F.col("id") % len(TEMPLATES)).cast("int"))
    drawn = spark.range(rows).select("id", kind.alias("k")).select("id", "k.*")
    letter = lambda i: F.substring("letters", F.pmod(F.xxhash64("id", i), F.char_length("letters")).cast("int") + 1, F.lit(1))
    body = F.array_join(F.transform(F.sequence(F.lit(1), F.col("size")), letter), "")
    return drawn.select(F.concat("start", body).alias("found"), "before", "after", "label")


def train(findings: DataFrame, trees: int = 15, depth: int = 6) -> RandomForestClassificationModel:
    """A forest from labelled ``found, before, after, label`` rows, where label 1 is a secret."""
    rows = findings.select(features(F.col("found"), F.col("before"), F.col("after")).alias("f"), "label").select("f.*", "label")
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3).fit(data)


def _votes(node, values: Column) -> Column:
    """A tree as nested conditions on the fields of ``values``: 1 for a secret."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    value = values[FEATURES[split.featureIndex()]]
    return F.when(value <= split.threshold(), _votes(node.leftChild(), values)).otherwise(_votes(node.rightChild(), values))


def forest_score(forest: RandomForestClassificationModel, values: Column) -> Column:
    """The share of trees that take a candidate with these features for a secret."""
    trees = [_votes(tree._java_obj.rootNode(), values) for tree in forest.trees]
    return reduce(lambda a, b: a + b, trees) / len(trees)


def scan(docs: DataFrame, forest: RandomForestClassificationModel, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``start, length, secret, score``, and ``redacted``, the text without them.

    ``start`` counts characters from 0. Both replace columns of those names.
    """
    docs, own = set_apart(docs.drop("secrets", "redacted"), text)
    kept = docs.columns
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), MARK, " ")
    marked = F.regexp_replace(clean, CANDIDATE, f"$1$3{MARK}$2$4$5{MARK}")
    parts = docs.select(*kept, F.split(marked, MARK).alias("_parts"))

    # Candidates are the parts at odd places.
    places = F.when(F.size("_parts") > 1, F.sequence(F.lit(1), F.size("_parts") - 2, F.lit(2)))
    part = lambda i: F.get("_parts", i)
    # The text around a candidate may itself hold candidates.
    left = lambda i: F.right(F.concat_ws("", part(i - 2), part(i - 1)), F.lit(AROUND))
    right = lambda i: F.left(F.concat_ws("", part(i + 1), part(i + 2)), F.lit(AROUND))
    seen = F.transform(places, lambda i: F.struct(i.alias("i"), features(part(i), left(i), right(i)).alias("f")))
    scored = F.transform(seen, lambda c: F.struct(c["i"].alias("i"), forest_score(forest, c["f"]).alias("score")))
    judged = parts.withColumn("_kept", F.filter(scored, lambda c: c["score"] >= min_score))
    before = lambda i: F.aggregate(F.slice("_parts", F.lit(1), i), F.lit(0), lambda n, p: n + F.char_length(p))
    finding = lambda c: F.struct(
        before(c["i"]).alias("start"), F.char_length(part(c["i"])).alias("length"), part(c["i"]).alias("secret"), c["score"]
    )
    hidden = F.transform("_parts", lambda p, i: F.when(F.exists("_kept", lambda c: c["i"] == i), "[secret]").otherwise(p))
    return judged.select(
        *own,
        F.coalesce(F.transform("_kept", finding), F.array()).alias("secrets"),
        F.when(F.size("_kept") > 0, F.array_join(hidden, "")).otherwise(F.col(text)).alias("redacted"),
    )
