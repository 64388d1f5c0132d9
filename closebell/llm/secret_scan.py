"""Detect credentials in text using regex patterns and a randomness score.

Three regex patterns match well-known secret formats. Other long sequences of key characters are scored
by two first-order character Markov models, one trained on random strings and one on benign identifiers,
and are reported when the log-likelihood ratio clearly favours the random model.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Maps each kind to (regex, capture group of the secret, minimum length). The group must end the match.
# Matches whose group is too short are dropped. "random" matches must also meet the log-ratio threshold.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (f"[{ALPHABET}]{{16,}}", 0, 16),
}

# Built-in phrases for generating benign identifiers. They supplement those extracted from the corpus.
BENIGN_PHRASES = """
    get user account, read config file, max retry count, default timeout seconds, http request handler,
    create table index, connection pool size, parse json value, abstract factory builder, open source
    project, quarterly sales report, background image width, application server logs, query result cache,
    window event listener, public key block, frequently asked questions, object storage bucket, update
    package version, string buffer length, network proxy settings, check build status, shopping cart
    total, machine learning workflow, privacy policy page, international shipping address, sync job queue
"""


def char_bigrams(value: Column | str) -> Column:
    """Return the overlapping character bigrams of a string column."""
    return F.regexp_extract_all(value, F.lit("(?=(..))"), 1)


def build_training_samples(
    docs_df: DataFrame, max_documents: int = 1_000, num_digests: int = 4_000
) -> DataFrame:
    """Generate synthetic training samples (sample, is_secret) for a corpus with no labelled secrets.

    Positive samples are ``num_digests`` digests, encoded in each alphabet that keys commonly use. Negative
    samples are three-word phrases in each common identifier style, plus dates and serial numbers. The
    phrases come from at most ``max_documents`` documents, sampled by a hash of ``doc_id``.
    """
    spark = docs_df.sparkSession
    sampling_hash = F.xxhash64("doc_id").alias("draw")
    sampled_hashes_df = (
        docs_df.select(sampling_hash).orderBy("draw").limit(max_documents)
    )
    builtin_text_df = spark.range(1).select(
        F.lit(" ".join(BENIGN_PHRASES.split())).alias("text")
    )
    three_word_phrases = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)[a-z]+ [a-z]+ [a-z]+"), 0
    )
    phrases_df = (
        docs_df.select(sampling_hash, "text")
        .join(F.broadcast(sampled_hashes_df), "draw", "left_semi")
        .select("text")
        .unionByName(builtin_text_df)
        .select(F.explode(three_word_phrases).alias("phrase"))
        .distinct()
    )
    phrase = F.col("phrase")
    numeric_suffix = F.pmod(F.xxhash64("phrase"), F.lit(100)).cast("string")
    identifier_variants = F.array(
        F.translate(phrase, " ", "_"),
        F.translate(phrase, " ", "-"),
        F.translate(phrase, " ", "/"),
        F.translate(phrase, " ", ""),
        F.translate(F.upper(phrase), " ", "_"),
        F.translate(F.initcap(phrase), " ", ""),
        F.concat_ws("_", F.translate(F.initcap(phrase), " ", "-"), numeric_suffix),
    )
    identifiers_df = phrases_df.select(F.explode(identifier_variants).alias("sample"))

    digests_df = spark.range(num_digests).select(
        F.sha2(F.col("id").cast("string"), 512).alias("digest")
    )
    digest = F.col("digest")
    base64 = F.regexp_replace(F.base64(F.unhex("digest")), r"\s|.==", "")
    digits = F.substring(F.regexp_replace(digest, "[a-f]", ""), 1, 16)
    serial_numbers = F.array(
        *[F.regexp_replace(digits, r"(\d{4})(?=\d)", f"$1{sep}") for sep in "-_/"]
    )
    encodings = F.array(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.regexp_replace(base64, "[^A-Za-z0-9]", ""),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
    )
    benign_df = identifiers_df.unionByName(
        digests_df.select(F.explode(serial_numbers).alias("sample"))
    )
    secrets_df = digests_df.select(
        F.explode(encodings).alias("sample"), F.lit(True).alias("is_secret")
    )
    return secrets_df.unionByName(benign_df.withColumn("is_secret", F.lit(False)))


def train_markov_models(samples_df: DataFrame, smoothing: float = 0.02) -> DataFrame:
    """Fit both Markov models to ``samples_df`` (sample, is_secret) and return each transition's ``log_ratio``.

    The result has one row per possible bigram in the alphabet. Each model is interpolated with a uniform
    distribution, weighted by ``smoothing``, which limits the influence of a single unseen transition. Null
    samples and labels are skipped, and empty input gives a log ratio of zero for every transition.
    """
    alphabet = F.lit(ALPHABET)
    alphabet_size = len(ALPHABET)
    char_length = F.lit(1)
    source_char = F.substr(
        alphabet, F.floor(F.col("id") / alphabet_size) + 1, char_length
    )
    bigram = F.concat(
        source_char, F.substr(alphabet, F.col("id") % alphabet_size + 1, char_length)
    )
    bigrams_df = samples_df.sparkSession.range(alphabet_size * alphabet_size).select(
        source_char.alias("source"), bigram.alias("pair")
    )
    counts_df = (
        samples_df.select(F.explode(char_bigrams("sample")).alias("pair"), "is_secret")
        .groupBy("pair")
        .agg(
            F.count_if("is_secret").alias("n_secret"),
            F.count_if(~F.col("is_secret")).alias("n_ordinary"),
        )
    )

    def log_probability(count_col: str) -> Column:
        empirical_prob = F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("source"))
        )
        return F.log(
            (1 - smoothing) * F.coalesce(empirical_prob, F.lit(1 / alphabet_size))
            + smoothing / alphabet_size
        )

    return (
        bigrams_df.join(counts_df, "pair", "left")
        .fillna(0)
        .select(
            "pair",
            (log_probability("n_secret") - log_probability("n_ordinary")).alias(
                "log_ratio"
            ),
        )
    )


def find_secrets(
    docs_df: DataFrame, model_df: DataFrame, min_log_ratio: float = 12.0
) -> DataFrame:
    """Return one row per secret: doc_id, text_hash, kind, start, value_start, end and the value's log_ratio.

    Offsets are zero-based, measured in code points and end-exclusive. A span covers the whole match, so
    an assignment's span begins at the variable name, and the secret itself begins at ``value_start``.
    Each kind is matched independently, leftmost first and without overlap, so one string can be reported
    under several kinds. ``text_hash`` is the text's xxhash64, which distinguishes rows sharing a ``doc_id``.

    Null and empty texts produce no matches. Duplicate rows count once, and a null ``doc_id`` is a valid key.
    Texts are scanned in full regardless of length. Other columns are ignored, and empty input gives an empty
    result.
    """

    # Spark does not expose match offsets, so derive them from the lengths of the matches and the gaps between them.
    def build_match_structs(kind: str) -> Column:
        pattern, group, _ = SECRET_PATTERNS[kind]

        def to_match_struct(gap: Column, match: Column) -> Column:
            value = F.regexp_extract(match, pattern, group) if group else match
            offset_delta = F.length(gap) + F.length(match)
            fields = {
                "kind": F.lit(kind),
                "advance": offset_delta,
                "width": F.length(match),
                "value": value,
            }
            return F.struct([field.alias(name) for name, field in fields.items()])

        gaps = F.slice(F.split("text", pattern), 1, F.size(kind))
        return F.when(
            F.size(kind) > 0, F.zip_with(gaps, kind, to_match_struct)
        ).otherwise(F.array())

    match_cols = {
        kind: F.regexp_extract_all("text", F.lit(rule[0]), 0)
        for kind, rule in SECRET_PATTERNS.items()
    }
    min_lengths = F.create_map(
        *[
            F.lit(item)
            for kind, rule in SECRET_PATTERNS.items()
            for item in (kind, rule[2])
        ]
    )
    cumulative_window = (
        Window.partitionBy("key", "kind")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_df = (
        docs_df.select(
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
            "text",
        )
        .withColumns(match_cols)
        .select(
            "key",
            F.posexplode(F.concat(*map(build_match_structs, SECRET_PATTERNS))).alias(
                "match_no", "match"
            ),
        )
        .select("key", "match_no", "match.*")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter(F.length("value") >= min_lengths[F.col("kind")])
        .withColumn("start", F.col("end") - F.col("width"))
        .withColumn("value_start", F.col("end") - F.length("value"))
    )
    return (
        matches_df.withColumn("pair", F.explode(char_bigrams("value")))
        .join(F.broadcast(model_df), "pair", "left")
        .groupBy("key", "kind", "start", "value_start", "end")
        .agg(F.coalesce(F.sum("log_ratio"), F.lit(0.0)).alias("log_ratio"))
        .filter((F.col("kind") != "random") | (F.col("log_ratio") >= min_log_ratio))
        .select("key.*", "kind", "start", "value_start", "end", "log_ratio")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents and return each row's secret counts and spans, formatted as ``kind:start:end``.

    Spans are comma-separated and ordered by start, then kind. ``base_sha256`` is the digest of the
    spans found by the fixed patterns, so it does not change when the models are retrained.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    secrets_df = find_secrets(
        docs_df, train_markov_models(build_training_samples(docs_df))
    )

    span = F.struct(
        "start",
        F.array_position(F.lit(list(SECRET_PATTERNS)), F.col("kind")),
        F.concat_ws(
            ":", "kind", F.col("start").cast("string"), F.col("end").cast("string")
        ).alias("label"),
    )
    doc_summary_df = secrets_df.groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    ).agg(
        *[
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sort_array(F.collect_list(span))["label"].alias("spans"),
    )
    base_spans = F.filter("spans", lambda label: ~label.startswith("random"))
    return (
        docs_df.select(
            "doc_id",
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
        )
        .join(doc_summary_df, "key", "left")
        .fillna(0, [f"n_{kind}" for kind in SECRET_PATTERNS])
        .select(
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            F.sha2(F.concat_ws(",", base_spans), 256).alias("base_sha256"),
            F.concat_ws(",", "spans").alias("spans"),
            "n_random",
        )
    )
