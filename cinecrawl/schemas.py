"""Fixed schemas of the input tables and of the catalog layouts."""

from pyspark.sql import types as T

CRAWL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

STORED_MOVIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("aspect_ratio", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("director_id", T.StringType()),
    T.StructField("actor_1_id", T.StringType()),
    T.StructField("actor_2_id", T.StringType()),
    T.StructField("actor_3_id", T.StringType()),
    T.StructField("gross", T.StringType()),
])

STORED_PEOPLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("actor_name", T.StringType()),
    T.StructField("actor_score", T.DoubleType()),
    T.StructField("actor_total_score", T.StringType()),
    T.StructField("movie_num", T.IntegerType()),
])

GENRE_RANGES = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("first_page", T.IntegerType()),
    T.StructField("last_page", T.IntegerType()),
])

GENRE_CURSORS = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("cursor", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("score", T.DecimalType(3, 1)),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("gross", T.StringType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("aspect_ratio", T.StringType()),
    T.StructField("director_id", T.StringType()),
    T.StructField("actor_1_id", T.StringType()),
    T.StructField("actor_2_id", T.StringType()),
    T.StructField("actor_3_id", T.StringType()),
])

SCORE = T.DecimalType(3, 1)
SCORE_SUM = T.DecimalType(18, 1)

MOVIE_COLUMNS = (
    "movie_id", "url", "name", "genres", "score", "release_year", "gross", "runtime",
    "aspect_ratio", "director_id", "actor_1_id", "actor_2_id", "actor_3_id",
)
TITLE_COLUMNS = (
    "movie_id", "name", "score", "release_year", "gross", "runtime", "aspect_ratio",
    "director_id", "actor_1_id", "actor_2_id", "actor_3_id",
)
STORED_MOVIE_COLUMNS = tuple(f.name for f in STORED_MOVIES.fields)
STORED_PEOPLE_COLUMNS = tuple(f.name for f in STORED_PEOPLE.fields)
