"""The crawled site: its host and the base URL used to make links absolute."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    host: str = "films.example.com"
    base_url: str = "https://films.example.com"

    def title_url(self, movie_id_col):
        from pyspark.sql import functions as F

        return F.concat(F.lit(self.base_url + "/title/"), movie_id_col, F.lit("/"))

    def person_url(self, person_id_col):
        from pyspark.sql import functions as F

        return F.concat(F.lit(self.base_url + "/name/"), person_id_col, F.lit("/"))


DEFAULT_SITE = Site()
