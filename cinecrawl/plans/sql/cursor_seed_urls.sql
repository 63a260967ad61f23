SELECT DISTINCT genre, cursor,
       'https://films.example.com/search/title/?genres=' || genre || '&after=' || cursor || '%3D%3D' AS url
FROM genre_cursors
