"""Secret scans: candidate strings judged by a random forest.

Candidates are long unbroken strings with digits, every value assigned after a
word like "password", and user names and passwords in URLs.  A random forest decides
from the string's length, its changes between letters, digits and capitals,
how much of it is made of ordinary words, whether it looks like a path, and
the words next to it, whether a candidate is a secret or a false alarm.  The
forest is trained from labelled findings.  Candidates, features and masking
use built-in functions only.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, free_name, numbered

RUN = "A-Za-z0-9+/_.~-"
# A run of characters that keys, tokens and passwords are made of, with a digit near its start or all in capitals.
LONG = rf"(?<![{RUN}])(?:(?=[A-Za-z+/_.~-]{{0,60}}[0-9])[{RUN}]{{12,}}|[A-Z]{{16,}}(?![{RUN}]))"
# A name with a credential word in it, and all up to its value: an equals sign or colon, an opening quote, a scheme.
NAME = (rf"(?<![{RUN}])[{RUN}]*?(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth)"
        rf"[{RUN}]{{0,40}}\\?[\"'`]?[ \t]{{0,8}}(?::=|=>|==?|:)[ \t]{{0,8}}\\?[\"'`]?(?:(?i:bearer|basic)[ \t]{{1,8}})?")
# A quoted value ends at its closing quote, another one at white space or the punctuation before it.
VALUE = (r"(?:(?<=\\[\"'])[^\"'\\\r\n]+(?=\\)|(?<=\")[^\"\\\r\n]*(?:\\.[^\"\\\r\n]*){0,50}(?<!\")(?=\")"
         r"|(?<=')[^'\\\r\n]*(?:\\.[^'\\\r\n]*){0,50}(?<!')(?=')|(?![\"'`])\S*[^\s,;.)\]}>\"'`])")
URL_USER = r"[^\s/:@\"'<>]+(?=(?::[^\s/\"'<>]*)?@)"
URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@\"'<>]{0,80}:)[^\s/\"'<>]+(?=@)"
# Groups 1 and 3 come before a candidate, the others are candidates.
CANDIDATE = f"({NAME})({VALUE})|(://)({URL_USER})|({URL_PASSWORD})|({LONG})"
ASKS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|credential|auth\w*|private[_-]?key|bearer)"
HARMLESS = r"(?i)(commit|sha\d*|md5|checksum|digest|revision|build|uuid|guid|order|invoice|isbn|phone|version|file|page|id)"
# What stands where a password would: nothing yet, a variable, a type or a remark.
PLACEHOLDER = (r"(?i)^(?:[$%<{\[(].*|[*x.#_-]+|none|null|nil|true|false|undefined|string|str|text|int\w*|bool\w*|required|optional|hidden|empty"
               r"|your\W?\w*|(?:os|process|self|this|config|settings|env|request|args)[.\[(].*|\w+\(.*)$")
MASK = "[SECRET]"
# Letters with digits, or capitals within a word more than once: neither a word nor a number.
NO_WORD = r"(?s)[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[a-z][A-Z].*[a-z][A-Z]"
SHORT = 12  # shorter secrets are masked elsewhere only where they stand alone
# Common letter groups of ordinary words; strings made of them are names, not keys.
SYLLABLES = r"(?i)(tion|ment|ing|the|and|ent|ion|ver|ter|der|con|par|est|ist|ung|ich|ado|ble|age|ure|ate|ers|all|for|dat|tab|fil|doc|img|page|html|index|report|version|user|name)"
FEATURES = ["chars", "digit_share", "letter_digit", "case_changes", "distinct_share", "word_share", "path_marks",
            "asked_for", "harmless_near", "assigned", "upper_share", "symbols", "tight", "plain_word", "placeholder", "url_user", "url_password"]


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate of every text, in order: the id column, ``place``, ``start``, ``found``, ``before`` and ``after``.

    ``place`` counts the candidates of a text from 0, ``start`` is the number
    of characters before it.  ``before`` and ``after`` are the 40 characters on
    either side.  NULL and empty texts have none.
    """
    mark = "\u0001"
    text = F.translate(F.col(text_col), mark, " ")
    # Each part but the last ends with a candidate: the text is cut behind every one.
    parts = F.split(F.regexp_replace(text, CANDIDATE, f"$1$3{mark}$2$4$5$6{mark}"), mark)
    rows = docs.where(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col), parts.alias("_parts"))
    ends = F.aggregate("_parts", F.array(F.lit(0)), lambda out, p: F.concat(out, F.array(F.element_at(out, -1) + F.length(p))))
    odd = F.filter(F.transform("_parts", lambda p, i: F.struct(i.alias("i"), p.alias("found"))), lambda x: x.i % 2 == 1)
    return (rows.withColumn("_ends", ends).withColumn("_odd", odd)
            .select(id_col, "_parts", "_ends", F.explode("_odd").alias("_one"))
            .select(id_col, F.floor(F.col("_one.i") / 2).alias("place"), F.get("_ends", F.col("_one.i")).cast("long").alias("start"),
                    F.col("_one.found").alias("found"), F.right(F.get("_parts", F.col("_one.i") - 1), F.lit(40)).alias("before"),
                    F.left(F.get("_parts", F.col("_one.i") + 1), F.lit(40)).alias("after")))


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows with ``found``, ``before`` and ``after``."""
    text, size = F.col("found"), F.greatest(F.length("found"), F.lit(1))
    count = lambda pattern: F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))
    near = F.concat_ws(" ", F.right("before", F.lit(24)), F.left("after", F.lit(12)))
    values = {
        "chars": size, "digit_share": count(r"[0-9]") / size,
        "letter_digit": count(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])") / size,
        "case_changes": count(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])") / size,
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / size,
        "word_share": (size - F.length(F.regexp_replace(text, SYLLABLES, ""))) / size,
        "path_marks": count(r"[/.]|-(?=[a-z])"),
        "asked_for": F.right("before", F.lit(24)).rlike(ASKS).cast("int"), "harmless_near": near.rlike(HARMLESS).cast("int"),
        "upper_share": count(r"[A-Z]") / size,
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("int"),
        "symbols": count(r"[^A-Za-z0-9+/_.~\s-]"), "tight": F.col("before").rlike(r"(=\s*|[\"'])$").cast("int"),
        "plain_word": text.rlike(r"^\p{L}?\p{Ll}*$").cast("int"), "placeholder": text.rlike(PLACEHOLDER).cast("int"),
        "url_user": F.col("before").rlike("://$").cast("int"), "url_password": F.col("before").rlike(r"://[^\s/:@]*:$").cast("int"),
    }
    return found.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()})


def made_up_findings(spark: SparkSession, rows: int = 12000) -> DataFrame:
    """Labelled findings to train from where no reviewed ones exist; all strings are made up from hashes.

    Some are keys, tokens and passwords of usual forms, also short ones and ones
    with symbols, the others are strings that scanners often mistake for them:
    checksums, identifiers, paths, versions, numbers, names with digits, and
    words and placeholders where a password could stand.
    """
    h = lambda k: F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"/{k}")), 256)
    pick = lambda k, *options: F.get(F.array(*[F.lit(o) for o in options]), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(options))).cast("int"))
    b64 = F.regexp_replace(F.base64(F.unhex(h(1))), "[=+/]", "x")
    upper = F.upper(F.translate(b64, "abcdefghijklmnopqrstuvwxyz", "QWERTYUIOPLKJHGFDSAZXCVBNM"))
    uuid = F.concat_ws("-", *[F.substring(h(2), a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    name = F.concat(pick(3, "report", "index", "user", "table", "version", "station", "comment"), pick(4, "-", "_", "."),
                    pick(5, "data", "page", "image", "document", "entry"), F.substring(F.conv(F.substring(h(6), 1, 8), 16, 10), 1, 4))
    secrets = [(F.concat(F.lit("AKIA"), F.left(upper, F.lit(16))), ("", "key ", "is ", "use ", "aws_access_key_id = ")),
               (F.left(h(7), F.lit(40)), ("token = \"", "secret: ", "api_key=", "auth token ")),
               (F.left(h(8), F.lit(18)), ("password=", "passwd: ", "pwd=", "secret=")),
               (F.left(b64, F.lit(36)), ("Bearer ", "token=", "api key ", "secret = '", "")),
               (F.concat(pick(9, "ghp_", "sk_live_", "xoxb-", "glpat-"), F.left(b64, F.lit(30))), ("", "with ", "token "))]
    harmless = [(F.left(h(10), F.lit(40)), ("commit ", "sha1 ", "revision ", "checksum: ")), (uuid, ("id ", "uuid=", "order ", "file ")),
                (F.concat(F.lit("static/"), name, F.lit(".html")), ("see ", "file ", "", "/")), (name, ("", "the ", "file ", "page ")),
                (F.conv(F.substring(h(11), 1, 13), 16, 10), ("phone ", "order ", "number ", "id: ", "")),
                (F.concat(pick(12, "mail", "www", "host", "smtp"), F.substring(F.conv(F.substring(h(13), 1, 2), 16, 10), 1, 2),
                          pick(14, ".example.com", ".example.org", ".example.net")), ("jo.doe@", "ann7@", "write to x.y.42@", "http://")),
                (F.concat_ws(".", *[F.conv(F.substring(h(15), 1 + 2 * k, 2), 16, 10) for k in range(4)]), ("", "address ", "from "))]
    harmless.append((F.upper(F.concat(*[pick(50 + k, "tion", "heit", "ment", "er", "the", "ando", "sch", "eau") for k in range(5)])), ("", "THE!! ", "DER!! ")))
    word = pick(60, "summer", "hunter", "monkey", "dragon", "winter", "letme", "falcon", "orange", "secure", "admin")
    digits = lambda k, n: F.substring(F.conv(F.substring(h(k), 1, 12), 16, 10), 2, n)
    letters = F.translate(b64, "0123456789", "kQvZpWmXtR")
    symbols = F.translate(F.left(b64, F.lit(15)), "aeimquyCGKOSW", "#$!&%*@^(?+;,")
    asks = ("password=", "pwd: ", "db_password = \"", "passwd='", "token=", "secret: ", "\"password\": \"", "api_key=")
    secrets += [(F.concat(word, digits(61, 1)), asks), (F.concat(F.initcap(word), digits(62, 4), pick(63, "!", "", "?", "#", "$")), asks),
                (symbols, asks), (F.left(letters, F.lit(26)), asks), (F.left(b64, F.lit(9)), asks), (word, ("password=", "passwd='", "db_password = \"", "pwd=")),
                (F.concat(F.left(b64, F.lit(8)), pick(64, "", "!", "$")), ("postgres://app:", "https://jo:", "amqp://user:", "mysql://root:")),
                (F.concat(word, digits(65, 2)), ("postgres://app:", "ftp://jo:", "redis://:", "mysql://root:")),
                (F.concat(pick(66, "ghp_", "x"), F.left(b64, F.lit(30))), ("https://", "git+https://"))]
    prose = pick(70, "the", "a", "required", "your", "is", "never", "ein", "das", "une", "los", "must", "word", "expired", "unknown", "and", "changed")
    blank = pick(71, "${DB_PASSWORD}", "None", "null", "********", "<password>", "string", "os.environ[\"PW\"]", "{{ token }}", "true", "getToken()", "xxxx", "your-password")
    harmless += [(prose, ("password: ", "token: ", "secret: ", "Auth: ", "passwords: ")), (F.initcap(prose), ("password: ", "token: ", "secret: ")),
                 (blank, asks), (pick(72, "git", "user", "app", "admin", "root", "jo", "postgres", "www-data"), ("ssh://", "https://", "postgres://", "ftp://"))]
    kinds = [F.struct(found.alias("found"), pick(20 + k, *before).alias("before"), F.lit(k < len(secrets)).cast("int").alias("label"))
             for k, (found, before) in enumerate(secrets + harmless)]
    return (spark.range(rows).select(F.get(F.array(*kinds), (F.col("id") % len(kinds)).cast("int")).alias("x"), "id")
            .select("x.found", F.concat(pick(40, "one of the ", "said the ", "und die ", "pour les ", "por el ", "it was. "), F.col("x.before")).alias("before"),
                    pick(41, "!! OF", " and more", "\"", " of the", ".", " en la").alias("after"), "x.label"))


def train(labelled: DataFrame, trees: int = 30, depth: int = 9, seed: int = 7) -> RandomForestClassificationModel:
    """A forest from labelled findings: rows of ``found``, ``before``, ``after`` and ``label`` (1: a secret)."""
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(labelled))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label").fit(table.select("features", "label"))


def judge(found: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to candidates; every candidate stays."""
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found))
    sure: Column = vector_to_array("probability")[1]
    return (forest.transform(table).withColumn("probability", sure).withColumn("is_secret", F.col("probability") >= 0.5)
            .drop("features", "rawPrediction", "prediction", *FEATURES))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All candidates in the documents of a folder with the forest's verdict."""
    return judge(findings(documents(spark, folder)), train(made_up_findings(spark)))


def mask_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None = None,
                 text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by a mark.

    A secret is masked where it was found.  Where its text is repeated it is masked
    too, unless it could be a word or a number, like the password "summer".  All
    rows and columns stay, and texts without secrets are unchanged (NULL
    stays NULL).  Only documents with candidates are stored and shuffled.
    """
    forest = forest or train(made_up_findings(docs.sparkSession))
    suspect = F.coalesce(F.col(text_col).rlike(CANDIDATE), F.lit(False))
    table, row = numbered(docs.where(suspect), "texts_with_candidates")
    known, text = free_name(table, "_secrets"), F.col(text_col)
    one = F.struct("start", F.length("found").alias("size"), "found")
    secrets = (judge(findings(table, row, text_col), forest).where("is_secret").groupBy(row)
               .agg(F.sort_array(F.collect_list(one)).alias(known)))
    end = lambda secret: secret["start"] + secret["size"]
    # The text between two secrets, and after the last, in order; texts hold under 2^31 characters.
    between = F.transform(known, lambda x, i: F.substring(
        text, (end(x) + 1).cast("int"), (F.coalesce(F.get(known, i + 1)["start"], F.length(text)) - end(x)).cast("int")))
    before = F.substring(text, F.lit(1), F.get(known, F.lit(0))["start"].cast("int"))
    repeated = F.sort_array(F.array_distinct(F.transform(F.filter(known, lambda x: x["found"].rlike(NO_WORD)), lambda x: F.struct(
        x["size"].alias("size"), x["found"].alias("found")))), asc=False)
    alone = lambda found: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(found, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    masked = F.aggregate(repeated, F.array_join(F.concat(F.array(before), between), MASK), lambda out, x: F.when(
        x["size"] >= SHORT, F.replace(out, x["found"], F.lit(MASK))).otherwise(F.regexp_replace(out, alone(x["found"]), F.lit(MASK))))
    cleaned = table.join(secrets, row, "left").withColumn(text_col, F.coalesce(masked, text))
    return docs.where(~suspect).unionByName(cleaned.select(*docs.columns))
