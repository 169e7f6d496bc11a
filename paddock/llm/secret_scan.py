"""Credentials left in documents: candidates, of which a random forest removes the false positives.

Any run of 16 or more characters of a key's alphabet is a finding, and so are
signed web tokens, passwords inside addresses, and any value of 4 or more
characters that is assigned to the name of a credential, or quoted after it,
whatever characters it has. The forest looks at its length, how often the kind of character changes, how much of it
dictionary words cover, whether it is part of a path and which words stand
before it. It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.lookups import join_facts
from paddock.llm.scratch import Scratch

#: Words that make up identifiers, file names and placeholders.
DICTIONARY = (
    "access account address admin app article asset bank build button card cart change class client code config "
    "content customer data default demo description detail document download email error example field file form "
    "format group handler header here home image index info insert item key language layer link list login long main "
    "manager message model module name news number object option order page param password path payment photo "
    "placeholder price product profile project public query read report request response result sample search secret "
    "section server service session setting shop site source static status style system table template test text "
    "thread title token type update upload user value version video view web widget window word your"
).split()
#: Words before a finding that name a credential.
CREDENTIAL = "token|secret|passw|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|authorization|bearer|auth[ _-]?key"
#: The name of a credential up to where its value begins.
_NAME = rf"(?=[abcpstABCPST])(?i:{CREDENTIAL})[A-Za-z0-9_]{{0,24}}[\"'`]?\]?\s{{0,3}}"
_ASSIGNED = rf"{_NAME}(?::=|=>|[:=]|(?<=\s)(?:is|was)(?=\s))\s{{0,3}}(?:(?i:bearer|basic)\s{{1,3}})?"
_RUN = r"[A-Za-z0-9_+/=\-]"
#: An address up to the password of its user.
_ADDRESS = r"[a-z][a-z0-9+.\-]{1,20}://[^\s/:@\"'<>]{0,64}:"
#: How keys of well-known services and signed web tokens begin.
ISSUED = "AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk_live_|sk-|xox[abp]-|AIza|eyJ"
#: What comes before the value in a finding that begins with a name.
LEAD = rf"^(?:(?:{_ASSIGNED}|{_NAME})[\"'`]|{_ASSIGNED}|{_ADDRESS})"
#: A quoted value with blanks is one finding unless it holds a long run, which then is a finding of its own.
FINDING = "|".join([
    *[rf"(?:{_ASSIGNED}|{_NAME}){q}(?:[^{q}\s]{{4,}}+|(?:(?!{_RUN}{{16}})[^{q}\n]){{4,}}+)(?={q})" for q in "\"'`"],
    rf"{_ASSIGNED}[^\s\"'`<>]{{3,}}[^\s\"'`<>.,;:)\]}}]",
    rf"{_ADDRESS}[^\s@/\"'<>]{{3,}}(?=@)",
    rf"eyJ{_RUN}{{6,}}\.{_RUN}{{6,}}\.{_RUN}{{6,}}",
    rf"(?={_RUN}{{16}})(?:(?!{_ASSIGNED}){_RUN}){{16,}}+",
])
#: Words before a finding that name a harmless digest, number or place.
HARMLESS = "commit|revision|checksum|sha-?[0-9]*|md5|etag|digest|integrity|isbn|invoice|order|card|phone|build|image|file|page|uuid"


def features(value: Column, before: Column) -> dict[str, Column]:
    """What the forest sees of a finding and the text before it on its line."""
    size = F.length(value).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "0")
    share = lambda pattern: (size - F.length(F.regexp_replace(value, pattern, ""))) / size
    near = F.lower(F.regexp_extract(before, r"[^\n]{0,32}$", 0))
    flag = lambda condition: condition.cast("double")
    return {
        "length": F.least(size, F.lit(200.0)),
        "changes": (F.length(kinds) - 1) / size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[^A-Za-z0-9]"),
        "blanks": share(r"\s"),
        "code": flag(value.rlike(r"^[$%<{\[(]|[a-z_]\.[a-z_]|[(){}]$")),
        "repeated": share(r"(.)\1{2,}"),
        "hex": flag(value.rlike("^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$")),
        "dictionary": F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "path": flag(before.rlike(r"[/.\\]$") | value.rlike("/[a-z]+/")),
        "assigned": flag(near.rlike(r"([=:]|\s(is|was))\s*[\"'`]?$")),
        "quoted": flag(near.rlike("[\"'`]$")),
        "credential": flag(near.rlike(rf"({CREDENTIAL})[a-z_]*[\"']?(\s(is|was))?[^a-z0-9]{{0,6}}$")),
        "issued": flag(value.rlike(f"^({ISSUED})")),
        "address": flag(before.rlike("://[^\\s/:@]*:$")),
        "harmless": flag(near.rlike(rf"({HARMLESS})[^a-z0-9]{{0,4}}$")),
    }


def labelled_findings(spark: SparkSession, rows: int = 4500) -> DataFrame:
    """Findings with a label: ``value``, ``before``, ``secret`` (0 or 1). All of them are made up.

    Random values are secrets after the name of a credential or a bare
    assignment, and harmless after the name of a digest or inside a path.
    Identifiers, placeholders, rulers and plain numbers are harmless anywhere.
    Short values after the name of a credential are secrets if they look like
    passwords, and harmless if they are plain words, prose or program code; the
    same goes for passwords in addresses. Keys that begin like those of well-known
    services are secrets after any text.
    """
    pick = lambda options, salt: F.element_at(
        F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int")
    )
    digest = F.sha2(F.concat(F.lit("made up "), F.col("id").cast("string")), 256)
    dense = F.translate(F.base64(F.unhex(digest)), "=", "")
    word = lambda salt: pick(DICTIONARY, salt)
    random = F.array(
        F.substring(digest, 1, 40), F.substring(digest, 1, 32), digest, F.upper(F.substring(digest, 1, 40)), dense,
        F.substring(dense, 1, 24), F.concat(pick(["sk_live_", "key-", "ghp_", "AKIA"], 1), F.substring(dense, 3, 30)),
    )
    plain = F.array(
        F.concat_ws("_", word(2), word(3), word(4), word(5)), F.concat_ws("-", word(2), word(3), word(4), word(5)),
        F.concat(word(2), word(3), word(4), word(5)), F.upper(F.concat_ws("_", word(2), word(3), word(4), word(5))),
        F.concat_ws("/", word(2), word(3), word(4), word(5)), F.repeat(pick(["-", "=", "x", "_", "0"], 6), 24),
        F.translate(F.substring(digest, 1, 16), "abcdef", "123456"),
    )
    some = lambda options, salt: F.element_at(options, (F.pmod(F.xxhash64("id", F.lit(salt)), F.size(options)) + 1).cast("int"))
    named = [
        'token = "', "token: ", "TOKEN = '", "api_key=", 'secret_key: "', "password = ", "Authorization: Bearer ",
        'the access key is "', "client_secret=", "pwd: ", "private key ", 'auth_key = "', "credentials: ",
    ]
    benign = [
        "commit ", "at revision ", "checksum: ", "sha256:", "md5 = ", 'etag: "', "digest ", "integrity=", "file ", "image ",
        "https://www.example.com/static/", "see /assets/js/app.", "in order ", "build ", "uuid: ", "page ",
    ]
    number = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(990)).cast("string")
    mark = pick(list("!@$.#%&*?-"), 10)
    size = (F.pmod(F.xxhash64("id", F.lit(11)), F.lit(9)) + 7).cast("int")
    short = F.array(
        F.substr(dense, F.lit(1), size), F.substr(digest, F.lit(1), size), F.concat(F.substring(dense, 1, 5), mark, F.substring(dense, 7, 5)),
        F.concat(F.initcap(word(2)), number, mark), F.concat(F.translate(F.initcap(word(2)), "aeo", "430"), mark, number),
        F.concat(word(2), number), F.concat(F.substring(dense, 1, 3), mark, F.substring(dense, 4, 3), mark, F.substring(dense, 9, 9)),
    )
    letters = F.translate(F.substr(digest, F.lit(1), size), "0123456789", "ghiklmnorst")
    usual = F.array(
        word(2), F.initcap(word(2)), F.concat_ws(" ", word(2), letters, word(4)), F.concat_ws(".", word(2), word(3)), F.concat(word(2), F.lit("()")),
        F.concat_ws("_", word(2), word(3)), F.concat(F.lit("${"), F.upper(word(2)), F.lit("}")), F.concat(F.lit("<"), word(2), F.lit(">")),
        F.repeat(pick(["*", "x", ".", "-"], 6), 8), letters, F.initcap(letters), pick(["null", "None", "true", "false", "required", "string"], 12),
    )
    issued = F.array(
        F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 3, 16))), F.concat(pick(["ghp_", "sk_live_", "glpat-", "xoxb-"], 1), F.substring(dense, 3, 30)),
        F.concat(F.lit("eyJ"), F.substring(dense, 1, 17), F.lit(".eyJ"), F.substring(dense, 5, 30), F.lit("."), dense),
    )
    anywhere = ["AWS ", "my key ", "use ", "and the ", "", "- ", "(", "curl with ", "token ", "then "]
    addresses = ["postgres://admin:", "mysql://root:", "https://user:", "redis://:", "see ftp://me:", "amqp://app:"]
    assigned = ['password = "', "password: ", "my password is ", "the token was ", "passwd=", "pwd = '", 'secret: "', "token=", "api_key: ", '"password": "', "DB_PASSWORD="]
    kind = F.pmod(F.col("id"), F.lit(9))
    return spark.range(rows).select(
        F.when(kind == 1, some(F.slice(random, 1, 6), 7)).when(kind == 2, some(plain, 7)).when(kind.isin(3, 7), some(short, 7))
        .when(kind.isin(4, 5, 8), some(usual, 7)).when(kind == 6, some(issued, 7)).otherwise(some(random, 7)).alias("value"),
        F.when(kind == 0, pick(named, 8)).when(kind == 1, pick(benign, 8)).when(kind.isin(3, 4, 5), pick(assigned, 8))
        .when(kind == 6, pick(anywhere, 8)).when(kind > 6, pick(addresses, 8))
        .otherwise(pick([*named, *benign, "and the ", "of ", "", "- "], 8)).alias("before"),
        kind.isin(0, 3, 6, 7).cast("double").alias("secret"),
    )


def train(labelled: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel:
    """A random forest over the features of labelled findings."""
    made = features(F.col("value"), F.col("before"))
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=11)
    stages = [VectorAssembler(inputCols=list(made), outputCol="features", handleInvalid="keep"), forest]
    return Pipeline(stages=stages).fit(labelled.select("secret", *[c.alias(name) for name, c in made.items()]))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Credentials in the documents: ``doc_id``, ``position``, ``value``, ``probability``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``position`` counts the findings of a document from 0, false ones included.
    A value that occurs twice is reported twice; repeated rows repeat their
    findings; null and empty texts have none, and neither has an empty table.
    """
    model = train(labelled if labelled is not None else labelled_findings(docs.sparkSession))
    around = F.transform(F.split("text", FINDING, -1), lambda part: F.right(part, F.lit(64)))
    found = (
        docs.where(F.col("text").rlike(FINDING))
        .select("doc_id", F.posexplode(F.arrays_zip(
            F.regexp_extract_all("text", F.lit(FINDING), F.lit(0)).alias("value"), around.alias("before")
        )).alias("position", "found"))
        .where("found.value is not null")
        .withColumn("lead", F.regexp_extract("found.value", LEAD, 0))
        .select(
            "doc_id", "position", F.expr("substr(found.value, length(lead) + 1)").alias("value"),
            F.concat("found.before", "lead").alias("before"),
        )
    )
    made = features(F.col("value"), F.col("before"))
    scored = model.transform(found.select("doc_id", "position", "value", *[c.alias(f) for f, c in made.items()]))
    return scored.select("doc_id", "position", "value", vector_to_array("probability")[1].alias("probability")).where(
        F.col("probability") >= threshold
    )


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "[SECRET]", distinctive: int = 16) -> DataFrame:
    """The documents with every secret found in them replaced by ``mark``; all columns and rows stay.

    A secret is replaced where it was found. One of ``distinctive`` characters
    or more is replaced wherever else the document repeats it, too; shorter
    ones could be part of a harmless word there.
    """
    saved = Scratch(docs.sparkSession, "secrets").save(
        secrets.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set(F.struct("position", "value")).alias("_secrets")), "values"
    )
    pieces = F.arrays_zip(F.split("text", FINDING, -1).alias("before"), F.regexp_extract_all("text", F.lit(FINDING), F.lit(0)).alias("found"))

    def cleaned(piece: Column, i: Column) -> Column:
        secret = F.get(F.filter("_secrets", lambda s: (s["position"] == i) & F.endswith(piece["found"], s["value"])), F.lit(0))["value"]
        lead = F.substr(piece["found"], F.lit(1), F.length(piece["found"]) - F.length(secret))
        return F.concat(piece["before"], F.when(secret.isNotNull(), F.concat(lead, F.lit(mark))).otherwise(F.coalesce(piece["found"], F.lit(""))))

    in_place = F.array_join(F.transform(pieces, cleaned), "")
    long = F.reverse(F.array_sort(F.transform(
        F.filter("_secrets", lambda s: F.length(s["value"]) >= distinctive), lambda s: F.struct(F.length(s["value"]).alias("n"), s["value"].alias("value"))
    )))
    clean = F.aggregate(long, in_place, lambda text, s: F.replace(text, s["value"], F.lit(mark)))
    return (
        join_facts(docs, saved, "doc_id", "left", width="_secrets")
        .withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean))
        .select(*docs.columns)
    )
