"""Shared inputs of the jobs: the crawl, its chosen pages and their extracted fields.

One ``CrawlInputs`` is built per job run. The extracted fields of the chosen
pages (the only Python stage) come from :mod:`cinecrawl.sources.extracted`:
parsed once per crawl snapshot, written as a table and read by every job and
every branch of a job's plan, so no plan runs the Python stage twice and jobs
over the same snapshot do not parse it again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrawl.functions.fields import score_value
from cinecrawl.operators import listings, pages, people, scores, titles
from cinecrawl.site import DEFAULT_SITE, Site
from cinecrawl.sources import extracted, tables

ALL_KINDS = ("title", "person", "listing")


class CrawlInputs:
    def __init__(self, spark: SparkSession, base_dir: str, site: Site = DEFAULT_SITE, kinds=ALL_KINDS,
                 actor_prefixes=pages.ACTOR_ROW_PREFIXES, prefer: str = "links"):
        self.spark = spark
        self.base_dir = base_dir
        self.site = site
        self.kinds = tuple(kinds)
        self.actor_prefixes = tuple(actor_prefixes)
        self.prefer = prefer

    @cached_property
    def pages(self) -> DataFrame:
        return tables.read_pages(self.spark, self.base_dir)

    @cached_property
    def shared_fields(self) -> DataFrame:
        """Extracted fields of the chosen fetch of every title, person and listing page."""
        return extracted.chosen_page_fields(
            self.spark, tables.table_path(self.base_dir, "crawl_pages"), self.pages, self.site, self.actor_prefixes
        )

    @cached_property
    def chosen(self) -> DataFrame:
        """The chosen (earliest usable) fetch of every title, person and listing page.

        Read from the shared fields table, which holds exactly these fetches, so
        no job scans the html again only to pick them.
        """
        return self.shared_fields.select("page_key", "kind", "page_id", "url", "fetched_at")

    @cached_property
    def fields(self) -> DataFrame:
        return self.shared_fields.where(F.col("kind").isin(list(self.kinds)))

    @cached_property
    def titles(self) -> DataFrame:
        return titles.title_records(self.fields)

    @cached_property
    def ratings(self) -> DataFrame:
        return titles.title_ratings(self.fields)

    @cached_property
    def links(self) -> DataFrame:
        return listings.listing_links(self.fields, self.site)

    @cached_property
    def edges(self) -> DataFrame:
        return listings.next_page_edges(self.fields, self.site)

    @cached_property
    def profiles(self) -> DataFrame:
        return people.person_profiles(self.fields)

    @cached_property
    def films(self) -> DataFrame:
        return people.filmography(self.fields, self.prefer)

    @cached_property
    def stored_movies(self) -> DataFrame:
        return tables.read_stored_movies(self.spark, self.base_dir)

    @cached_property
    def stored_actors(self) -> DataFrame:
        return tables.read_stored_actors(self.spark, self.base_dir)

    @cached_property
    def stored_directors(self) -> DataFrame:
        return tables.read_stored_directors(self.spark, self.base_dir)

    @cached_property
    def stored_people(self) -> DataFrame:
        return people.stored_people(self.stored_actors, self.stored_directors)

    @cached_property
    def resolved(self) -> DataFrame:
        return scores.resolve_scores(self.films, self.stored_movies, self.ratings)

    @cached_property
    def catalog(self) -> DataFrame:
        from cinecrawl.operators.catalog import movie_catalog

        return movie_catalog(self.titles, self.links)

    @cached_property
    def title_fetches(self) -> DataFrame:
        """The fields of every usable title fetch, not only the chosen one."""
        return extracted.title_fetch_fields(
            self.spark, tables.table_path(self.base_dir, "crawl_pages"), self.pages, self.site
        )

    @cached_property
    def fetch_ratings(self) -> DataFrame:
        """The rating of every usable title fetch."""
        return self.title_fetches.select(
            F.col("page_key").alias("movie_id"), "page_id", "fetched_at",
            score_value("rating_text").alias("score"),
        )

    @cached_property
    def listing_fetches(self) -> DataFrame:
        """The fields of every usable listing fetch, not only the chosen one."""
        return extracted.listing_fetch_fields(
            self.spark, tables.table_path(self.base_dir, "crawl_pages"), self.pages, self.site
        )

    @cached_property
    def person_fetches(self) -> DataFrame:
        """The fields of every usable person fetch, not only the chosen one."""
        return extracted.person_fetch_fields(
            self.spark, tables.table_path(self.base_dir, "crawl_pages"), self.pages, self.site
        )

    @cached_property
    def all_fetches(self) -> DataFrame:
        """The fields of every usable title, person and listing fetch."""
        return self.title_fetches.unionByName(self.person_fetches).unionByName(self.listing_fetches)
