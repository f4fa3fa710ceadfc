"""Secret scanning: a broad regex finds candidates, and a random forest filters false positives.

Most candidates are checksums, identifiers, placeholders or long words. The forest is trained on
labelled findings, using length, character class transitions, coverage by the corpus's vocabulary,
path and surrounding keywords as features. It is fitted with Spark ML and evaluated as a plain SQL
expression, so a scan uses only built-in functions and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chartline.llm.frames import let
from chartline.sinks.ddl import quote_text
from chartline.storage import Folder, escape_glob
from chartline.workspace import checkpoint, get_checkpoint_dir

DICTIONARY_WORDS = 20_000
MAX_TRAINING_FINDINGS = 50_000

_SECRET_WORDS = (
    "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth|bearer"
)
_DIGEST_WORDS = (
    "commit|checksum|digest|hash|sha[0-9]*|md5|etag|integrity|revision|uuid|id"
)
_SAMPLE_WORDS = "example|sample|dummy|fake|placeholder|change_?me|your|todo|redacted"
# Key prefixes used by well-known services.
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk_live_|xox[abps]-|eyJ"

# Matches a value assigned to a secret-like name, or any long run of characters used in keys.
# The short lookbehind is only an optimization: it skips the long one at most positions.
_CANDIDATE_PATTERN = (
    rf"""(?<=[:=] ?["']?)(?<=(?i:{_SECRET_WORDS})["']? ?[:=] ?["']?)[^\s"',;]{{8,}}+"""
    r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
)
_CONTEXT_CHARACTERS = 40
_FRAGMENT_LETTERS = 4
_CANDIDATES_PER_CHUNK = 256


@dataclass(frozen=True)
class Forest:
    """Decision trees as node-indexed arrays. Leaves point to themselves; `votes` holds scores."""

    roots: Sequence[int]
    features: Sequence[int]
    thresholds: Sequence[float]
    lower: Sequence[int]
    upper: Sequence[int]
    votes: Sequence[float]
    depth: int

    @classmethod
    def of(
        cls, model: RandomForestClassificationModel, spark: SparkSession
    ) -> "Forest":
        """Build a Forest by saving a Spark ML model and reading back its node table."""
        with Folder(spark, get_checkpoint_dir(spark)).staging() as staging:
            model.save(staging.path("forest"))
            model_data = spark.read.parquet(escape_glob(staging.path("forest/data")))
            nodes = sorted(model_data.select("treeID", "nodeData.*").collect())

        index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
        return cls(
            roots=[i for i, node in enumerate(nodes) if node.id == 0],
            features=[max(node.split.featureIndex, 0) for node in nodes],
            thresholds=[
                (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
            ],
            lower=[
                index.get((node.treeID, node.leftChild), i)
                for i, node in enumerate(nodes)
            ],
            upper=[
                index.get((node.treeID, node.rightChild), i)
                for i, node in enumerate(nodes)
            ],
            votes=[
                node.impurityStats[1] / (sum(node.impurityStats) or 1) for node in nodes
            ],
            depth=model.getMaxDepth(),
        )

    def probability(self, feature_values: Column) -> Column:
        """Return the mean probability across all trees for an array of feature values."""
        roots, features, left_child, right_child = (
            _table(column, "int")
            for column in (self.roots, self.features, self.lower, self.upper)
        )
        thresholds = _table(self.thresholds, "double")
        votes = _table(self.votes, "double")
        levels = array_repeat(lit(0), self.depth)

        def sum_votes(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_left = values[features[node]] <= thresholds[node]
                return when(go_left, left_child[node]).otherwise(right_child[node])

            def add_tree_vote(acc: Column, root: Column) -> Column:
                return acc + votes[aggregate(levels, root, descend)]

            return aggregate(roots, lit(0.0), add_tree_vote)

        return let(feature_values, sum_votes) / len(self.roots)


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest and the dictionary used to compute its features."""

    dictionary: Sequence[str]
    forest: Forest


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    path_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, path, start, end, masked, score and is_secret for every candidate.

    Offsets are in code points, and the end is exclusive. Rejected candidates are included for
    review. `masked` shows only a short prefix of each value, so the result contains no secrets.

    Null or empty texts have no candidates, and a null path matches no path features. Texts are
    scanned in full, regardless of length. The min_score threshold is inclusive. Duplicate rows
    produce duplicate findings, and null ids are preserved. Other columns are ignored, regardless
    of name. Empty input produces no findings.
    """
    candidates = find_candidates(docs, id_column, path_column, text_column)
    score = secret_filter.forest.probability(
        _extract_features(secret_filter.dictionary)
    )
    prefix_length = least(lit(4), F.length("value") / 5).cast("int")
    masked = concat(F.left("value", prefix_length), lit("***")).alias("masked")
    scored = candidates.select(
        "doc_id", "path", "start", "end", masked, score.alias("score")
    )
    return scored.withColumn("is_secret", col("score") >= min_score)


def find_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    path_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, path, start, end, value, before and after for every potential secret.

    Add an is_secret label column to use these rows as training data for fit_secret_filter.
    """
    texts = docs.select(id_column, path_column, text_column).toDF(
        "doc_id", "path", "text"
    )
    parts = struct(
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0).alias("values"),
        split("text", _CANDIDATE_PATTERN).alias("gaps"),
    )
    values, gaps = col("values"), col("gaps")
    with_context = transform(
        values,
        lambda value, i: struct(
            value.alias("value"),
            F.right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            (F.length(gaps[i]) + F.length(value)).cast("long").alias("stride"),
        ),
    )

    # A candidate's end offset is the prefix sum of the strides. Compute a base offset per chunk,
    # then sum within the chunk, since a full prefix sum per candidate is slow for long texts.
    def sum_strides(column: str, count: Column) -> Column:
        return aggregate(
            F.slice(col(column)["stride"], 1, count), lit(0).cast("long"), _add
        )

    chunk_start = explode(
        sequence(lit(0), size("found") - 1, lit(_CANDIDATES_PER_CHUNK))
    )
    chunk = struct(
        sum_strides("found", col("first")).alias("base"),
        F.slice("found", col("first") + 1, _CANDIDATES_PER_CHUNK).alias("lot"),
    )
    # Emit the arrays from generators so Spark evaluates them once rather than at every reference.
    return (
        texts.filter(col("text").rlike(_CANDIDATE_PATTERN))
        .select("doc_id", "path", inline(array(parts)))
        .select("doc_id", "path", explode(array(with_context)).alias("found"))
        .withColumn("first", chunk_start)
        .select("doc_id", "path", inline(array(chunk)))
        .select("*", posexplode("lot").alias("at", "one"))
        .withColumn("end", col("base") + sum_strides("lot", col("at") + 1))
        .withColumn("start", col("end") - F.length("one.value"))
        .select(
            "doc_id", "path", "start", "end", "one.value", "one.before", "one.after"
        )
    )


def find_common_words(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS, text_column: str = "text"
) -> list[str]:
    """Return the top words of 4 to 16 ASCII letters by document frequency, then alphabetically."""
    word_pattern = lit(rf"(?<![a-z0-9])[a-z]{{{_FRAGMENT_LETTERS},16}}+(?![a-z0-9])")
    doc_words = array_distinct(
        regexp_extract_all(F.lower(text_column), word_pattern, 0)
    )
    words = docs.select(explode_outer(doc_words).alias("word")).dropna()
    doc_freqs = checkpoint(words.groupBy("word").agg(F.count("*").alias("documents")))

    # Find the frequency cutoff first; otherwise every partition would send its own top words.
    histogram = doc_freqs.groupBy("documents").agg(F.count("*").alias("words"))
    rank = F.sum("words").over(Window.orderBy(desc("documents"))) - col("words")
    top_freqs = histogram.withColumn("ahead", rank).filter(col("ahead") < max_words)
    min_freq = top_freqs.agg(F.min("documents")).scalar()
    top_words = doc_freqs.filter(col("documents") >= min_freq).orderBy(
        desc("documents"), "word"
    )
    return [row.word for row in top_words.take(max_words)]


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
    num_trees: int = 32,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train the forest on findings with value, before, after, path and is_secret columns.

    At most `max_findings` rows are used, sampled by hash. Rows with a null value or label are
    skipped. If the sample has no negative examples, the filter accepts every candidate.
    """
    labelled = findings.select("value", "before", "after", "path", "is_secret")
    valid = labelled.dropna(subset=["value", "is_secret"])
    sample = valid.orderBy(xxhash64(lit(seed), *valid.columns)).limit(max_findings)
    featurized = sample.select(
        col("is_secret").cast("double"), _extract_features(dictionary)
    )
    examples = checkpoint(featurized.toDF("label", "values"))

    labels = [row.label for row in examples.select("label").distinct().collect()]
    if len(labels) < 2:
        return SecretFilter(
            dictionary, Forest([0], [0], [0.0], [0], [0], labels or [1.0], 0)
        )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    model = classifier.fit(examples.withColumn("features", array_to_vector("values")))
    return SecretFilter(dictionary, Forest.of(model, findings.sparkSession))


def _extract_features(dictionary: Sequence[str]) -> Column:
    """Build a numeric feature array from the value, before, after and path columns."""
    value = col("value")
    length = greatest(F.length("value"), lit(1))
    before, after, path = (
        F.lower(coalesce(col(name).cast("string"), lit("")))
        for name in ("before", "after", "path")
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def has_keyword(text: Column, keywords: str, suffix: str = "(?![a-z])") -> Column:
        return text.rlike(f"(?<![a-z])(?:{keywords}){suffix}")

    context = concat_ws(" ", before, after)
    features = [
        length,
        # Character classes and the transitions between them.
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        value.rlike(f"^(?:{_ISSUER_PREFIXES})"),
        # Words inside the value.
        _dictionary_coverage(dictionary),
        F.lower(value).rlike(_SAMPLE_WORDS),
        # Keywords in the path.
        has_keyword(path, "tests?|fixtures?|mocks?|examples?|samples?|docs?|readme"),
        has_keyword(
            path, "env|conf|config|settings|secrets?|deploy|ya?ml|ini|properties|pem"
        ),
        has_keyword(path, "lock|sum|checksums?|manifest|changelog"),
        # Keywords in the surrounding context.
        before.rlike(f"(?:{_SECRET_WORDS})[^a-z0-9]*$"),
        has_keyword(before, _DIGEST_WORDS, suffix="[^a-z0-9]*$"),
        before.rlike("""[:=] ?["']?$"""),
        has_keyword(context, _SECRET_WORDS),
        has_keyword(context, _DIGEST_WORDS),
        has_keyword(context, _SAMPLE_WORDS),
    ]
    return array(*(feature.cast("double") for feature in features))


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Return the fraction of the value's character 4-grams that occur in a dictionary word."""
    dictionary_ngrams = {
        word[i : i + _FRAGMENT_LETTERS]
        for word in dictionary
        for i in range(len(word) - _FRAGMENT_LETTERS + 1)
    }
    if not dictionary_ngrams:
        return lit(0)
    # Build a single SQL expression to avoid one JVM call per literal.
    in_list = ", ".join(map(quote_text, sorted(dictionary_ngrams)))
    ngrams_sql = f"regexp_extract_all(lower(value), '(?=(.{{{_FRAGMENT_LETTERS}}}))')"
    match_count = expr(f"size(filter({ngrams_sql}, run -> run IN ({in_list})))")
    return match_count / greatest(F.length("value") - _FRAGMENT_LETTERS + 1, lit(1))


def _table(values: Sequence[float], element_type: str) -> Column:
    return split(lit(" ".join(map(repr, values))), " ").cast(f"array<{element_type}>")


def _add(left: Column, right: Column) -> Column:
    return left + right
