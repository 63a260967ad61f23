"""cinecrawl: a movie catalog and person scores built with Spark from crawled film-site pages.

The library turns a table (or stream) of already-fetched web pages into a
typed movie catalog, scores actors and directors by the mean rating of their
titles, keeps stored catalog tables current, and reports on the crawl itself.
Every job is a DataFrame-to-DataFrame function; see README.md for the map.
"""

__version__ = "0.1.0"
