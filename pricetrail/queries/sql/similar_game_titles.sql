WITH forms AS (SELECT DISTINCT ${title_form: game_title} AS form FROM warehouse_prices),
sets AS (
    SELECT form, list_distinct([substring(form, i, 3) FOR i IN range(1, length(form) - 1)]) AS trigrams FROM forms
),
members AS (SELECT form, len(trigrams) AS size, unnest(trigrams) AS trigram FROM sets)
SELECT a.form AS form_a, b.form AS form_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (trigram)
WHERE a.form < b.form
GROUP BY a.form, b.form, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
