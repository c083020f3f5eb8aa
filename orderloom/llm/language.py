"""Language identification by a sparse classifier over character n-grams."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.char_ngrams import inverse_document_frequencies, labelled_sample
from orderloom.llm.softmax import SoftmaxModel, train

SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"


def language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> SoftmaxModel:
    """Learn languages from ``text`` and ``lang`` of documents whose language is known.

    Document frequencies cover every row; the classifier is fitted to about
    ``per_language`` rows of each language.
    """
    known = documents.where("lang IS NOT NULL").select("doc_id", "text", F.col("lang").alias("label"))
    return train(*labelled_sample(known, per_language), inverse_document_frequencies(known))


def identify_language(documents: DataFrame, model: SoftmaxModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    A text that is missing or has no letter is ``und`` with score 0, as is every
    text when the model has no language to choose from. Each input row gives one
    output row; columns of the same names are replaced.
    """

    def predict(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if model.labels and texts:
                found = model.probabilities(texts)
                for i, best in enumerate(found.argmax(axis=1)):
                    if texts[i] and any(map(str.isalpha, texts[i])):
                        names[i], scores[i] = model.labels[best], float(found[i, best])
            columns = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    rows = documents.drop("lang_pred", "score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    return rows.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double"]))


def sure_language(least: float = 0.3) -> Column:
    """Whether a prediction names a language with at least this probability."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)
