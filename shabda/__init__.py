"""shabda: hate-speech and emotion classification of Marathi social-media text on Spark.

The package turns raw posts, tweets and chat messages into cleaned text, n-gram TF-IDF
features, Naive Bayes and logistic-regression models, evaluation reports and labelled
message tables or streams. Every job is a DataFrame transformation that Spark plans and
distributes; models are small, bounded artefacts that are saved and reloaded for scoring.

Layout:
    functions/  column expressions: text cleaning, tokens, n-grams, bounded literals
    sources/    table readers, CSV corpus reader, corpus layouts and deduplication
    operators/  labels, features, Naive Bayes, logistic regression, metrics, messages,
                corpus profiling and approximate sketches
    plans/      end-to-end jobs taking (spark, data_dir) and returning a DataFrame
    streaming/  Structured Streaming jobs over the tweet and chat feeds
"""

__version__ = "0.1.0"
