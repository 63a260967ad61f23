SELECT genre, CAST(i AS INTEGER) AS page_index, CAST(50 * i + 1 AS INTEGER) AS start,
       'https://films.example.com/search/title/?genres=' || genre || '&start=' || CAST(50 * i + 1 AS VARCHAR) AS url
FROM (
  SELECT genre, unnest(generate_series(first_page, last_page)) AS i
  FROM genre_ranges
  WHERE last_page >= first_page
) pages
