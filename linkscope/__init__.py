"""linkscope: front-page link analytics on Spark.

The package turns archived captures of a news front page into a table of
links, flags the splash headline and the top stories, cleans and enriches
the URLs, separates permanent directory links from short-lived news stories
with MLlib k-means, and stores the results partitioned by half-year.

Every operator is a DataFrame transformation. Job functions in
``linkscope.plans`` take ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``.
"""

from linkscope.profile import DEFAULT_PROFILE, SiteProfile

__all__ = ["DEFAULT_PROFILE", "SiteProfile"]
