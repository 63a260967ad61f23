"""Small hand-written crawl rows for tests.

All pages, names and ids below are made up for the tests. They copy the
site's layout and its usual breakage (unclosed tags, decoys in comments and
scripts, odd field text) so each selector and column rule can be checked
against an expected value written by hand.
"""

from __future__ import annotations

import datetime as dt

from cinecrawl.schemas import CRAWL_PAGES

BASE = "https://films.example.com"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


TIDY_TITLE = """<html><head><title>x</title></head><body>
<div class="title_wrapper"><h1>Made\u00a0Up Film\t<span id="titleYear">(<a href="/year/2005/">2005</a>)</span></h1></div>
<div class="ratings_wrapper"><span itemprop="ratingValue">7.25</span></div>
<div class="txt-block"><h4 class="inline">Gross USA:</h4> $1</div>
<div class="txt-block"><h4 class="inline">Cumulative Worldwide Gross:</h4> $1,234,567  </div>
<div class="txt-block"><h4 class="inline">Runtime:</h4> <time datetime="PT95M">1h 35min</time></div>
<div class="txt-block"><h4 class="inline">Aspect Ratio:</h4> 2.35\u00a0: 1</div>
<div class="plot_summary_wrapper"><div class="plot_summary">
<div class="summary_text">A made-up plot.</div>
<div class="credit_summary_item"><h4>Directors:</h4><a href="/name/nm0000001/?ref_=tt_ov_dr">A</a>, <a href="/name/nm0000002/">B</a></div>
<div class="credit_summary_item"><h4>Writer:</h4><a href="/name/nm0000009/">W</a></div>
<div class="credit_summary_item"><h4>Stars:</h4><a href="/name/nm0000003/">C</a>, <a href="/name/nm123/">bad</a>,
<a href="/name/nm0000004/?ref_=tt_ov_st">D</a>, <a href="/name/nm0000005/">E</a><a href="fullcredits/">See full cast</a></div>
</div></div>
</body></html>"""

BROKEN_TITLE = """<html><body><p>intro<br>line
<!-- <span itemprop="ratingValue">9.9</span> <div class="title_wrapper"><h1>Decoy</h1></div> -->
<script>var s = '<span itemprop="ratingValue">8.8</span><time>3h</time>';</script>
<div class="title_wrapper"><h1>Tom &amp; Jerry:\nReturn</h1>
<div id="titleYear"><a> 2005</a></div></div>
<span itemprop="ratingValue">7,5</span>
<div><h4>Gross:</h4>   </div>
<time>95 min</time> <time>1h 40min</time>
<div class="plot_summary_wrapper"><div>
<div>summary</div><div><h4>Director:</h4></div><div><h4>Stars:</h4><a href="/name/nm0000006/">F</a></div>
</div></div>
<p>never closed"""

TIMES_TITLE = """<div class="title_wrapper"><h1>Short</h1></div>
<span itemprop="ratingValue">10</span><div id="titleYear"><a>2019</a></div>
<time>2h</time><time>45min</time><time>1,5 min</time>"""

PERSON_PAGE = """<html><body>
<h1><span class="itemprop">Jane\u00a0Doe </span></h1><span class="itemprop">Second</span>
<div id="filmo-head-actress" class="head">Actress</div>
<div class="filmo-category-section">
<div class="filmo-row" id="actress-tt0000002"><b><a href="/title/tt0000002/">X</a></b></div>
<div class="filmo-row" id="actor-tt0000010"><b><a href="/title/tt0000010/">Y</a></b></div>
</div>
<!-- <div id="actor-tt0000011"></div> -->
<div id="actor-tt0000010"></div>
<div class="filmo-category-section">
<div class="filmo-row" id="director-tt0000020"><b><a href="/title/tt0000021/?ref_=nm_flmg">P</a></b></div>
<div class="filmo-row"><b><a href="/title/tt0000022/">Q</a></b></div>
<div class="filmo-row"><b><a href="/list/ls01/">not a title</a></b></div>
</div>
<div id="filmo-head-director" class="head">Director</div>
</body></html>"""

PERSON_HEADER_FIRST = """<span class="itemprop"></span>
<div id="filmo-head-director" class="head">Director</div>
<div class="filmo-category-section">
<div class="filmo-row" id="director-tt0000030"><b><a href="/title/tt0000030/">R</a></b></div>
<div class="filmo-row" id="director-tt0000031"><b><a href="/title/tt0000031/">S</a></b></div>
</div>"""

LISTING_PAGE = """<html><body>
<div class="lister-item"><h3 class="lister-item-header"><span>1.</span><a href="/title/tt0000100/?ref_=adv_li_tt">One</a></h3></div>
<div class="lister-item"><h3 class="lister-item-header promo"><a href="/title/tt0000999/">Promo</a></h3></div>
<div class="lister-item"><h3 class="lister-item-header"><a href="https://films.example.com/title/tt0000101/">Two</a></h3></div>
<div class="lister-item"><h3 class="lister-item-header"><a href="/title/notanid/">Bad</a></h3></div>
<a class="lister-page-next next-page promo" href="/search/title/?genres=sci-fi&amp;after=DECOY%3D%3D">Decoy</a>
<a class="lister-page-next next-page" href="/search/title/?genres=sci-fi&amp;after=NEXT%3D%3D">Next</a>
</body></html>"""

LAST_LISTING_PAGE = """<h3 class="lister-item-header"><a href="/title/tt0000102/">Three</a></h3>"""


def crawl_rows():
    """(page_id, url, fetched_at, http_status, html) rows covering each page kind."""
    return [
        (1, f"{BASE}/title/tt0000050/", at(5), 200, TIDY_TITLE),
        # A later refetch of the same title under another URL form; the earlier fetch is chosen.
        (2, "http://FILMS.example.com/title/tt0000050?ref_=x#top", at(9), 200, BROKEN_TITLE),
        (3, f"{BASE}/title/tt0000051/", at(1), 200, BROKEN_TITLE),
        (4, "https://m.films.example.com/title/tt0000052/", at(2), 200, TIMES_TITLE),
        (5, f"{BASE}/name/nm0000777/", at(3), 200, PERSON_PAGE),
        (6, f"{BASE}/name/nm0000778/", at(3), 200, PERSON_HEADER_FIRST),
        (7, f"{BASE}/search/title/?genres=sci-fi&start=1", at(0), 200, LISTING_PAGE),
        (8, f"{BASE}/search/title/?genres=sci-fi&after=NEXT%3D%3D", at(1), 200, LAST_LISTING_PAGE),
        # Unusable fetches: an error status, a missing body and a foreign host.
        (9, f"{BASE}/title/tt0000053/", at(1), 503, "<html></html>"),
        (10, f"{BASE}/title/tt0000054/", at(1), 200, None),
        (11, "https://films.example.org/title/tt0000055/", at(1), 200, TIDY_TITLE),
        # An earlier fetch with an error does not hide the later usable one.
        (12, f"{BASE}/title/tt0000051/", at(0), 404, None),
    ]


def crawl_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else crawl_rows(), CRAWL_PAGES)
