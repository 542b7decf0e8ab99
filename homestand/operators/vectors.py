"""Encode token bags as sparse MLlib count vectors."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.functions.tokens import lookup_key

# At 64 bytes per key, this limits the dictionary that MLlib broadcasts to 256 MB of text.
MAX_VECTOR_SIZE = 2**22


class Vectorizer:
    """Encodes token bags with a frozen vocabulary, given as ``(token, token_idx)`` rows indexed from 0.

    Encoding needs no shuffle. Out-of-vocabulary tokens are dropped, but their games are kept.
    """

    def __init__(self, vocabulary: DataFrame):
        jvm = vocabulary.sparkSession._jvm
        sorted_vocabulary = vocabulary.filter(
            f"token_idx <= {MAX_VECTOR_SIZE}"
        ).orderBy("token_idx")
        # Keep the keys in the JVM. ``from_vocabulary`` would transfer them with one Py4J call per token.
        keys_jdf = sorted_vocabulary.selectExpr(lookup_key("token"))._jdf
        terms = getattr(keys_jdf, "as")(
            jvm.org.apache.spark.sql.Encoders.STRING()
        ).collect()
        self.size = len(terms)
        if self.size > MAX_VECTOR_SIZE:
            raise ValueError(
                f"expected a vocabulary of at most {MAX_VECTOR_SIZE:,} tokens"
            )
        if self.size:
            self._model = CountVectorizerModel(
                jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
            )
            self._model.setInputCol("_keys").setOutputCol("vector")

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``vector``, the MLlib vector of each bag's token counts."""
        if not self.size:
            raise ValueError("MLlib has no vectors over an empty vocabulary")
        keyed = examples.selectExpr(
            "*", f"transform(tokens, token -> {lookup_key('token')}) AS _keys"
        )
        return self._model.transform(keyed).drop("_keys")

    def describe(self, examples: DataFrame) -> DataFrame:
        """Add ``features``, the vector as text like ``'0:1 17:2'``, and ``n_unseen``, the out-of-vocabulary count."""
        if not self.size:
            return examples.selectExpr(
                "*", "'' AS features", "size(tokens) AS n_unseen"
            )
        entries = "zip_with(vector.indices, vector.values, (at, n) -> at || ':' || CAST(n AS INT))"
        n_seen = "CAST(aggregate(vector.values, 0D, (total, n) -> total + n) AS INT)"
        return (
            self.transform(examples)
            .withColumn("vector", F.unwrap_udt("vector"))
            .selectExpr(
                "* EXCEPT (vector)",
                f"concat_ws(' ', {entries}) AS features",
                f"size(tokens) - {n_seen} AS n_unseen",
            )
        )
