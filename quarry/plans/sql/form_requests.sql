-- A GET URL and a POST body for each employee name and quest.
WITH names AS (
    SELECT DISTINCT trim(check_name) AS name FROM employee WHERE trim(check_name) <> ''
), quests(quest) AS (
    VALUES ('to seek the grail'), ('to learn Python'), ('to scrape the web')
), encoded AS (
    SELECT name, quest, 'name=' || url_encode(name) || '&quest=' || url_encode(quest) || '&color=blue' AS q
    FROM names CROSS JOIN quests
)
SELECT name, quest, 'https://forms.example.org/reply?' || q AS get_url, replace(q, '%20', '+') AS post_body FROM encoded
