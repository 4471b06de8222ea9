-- uses: unsold_by_name, dollar_labels
SELECT (SELECT count(*) FROM profitable_rows) AS row_count,
       amount::DECIMAL(25, 2) AS unsold_value, label AS unsold_label
FROM dollar_labels
WHERE amount = (SELECT coalesce(sum(unsold_value), 0) FROM unsold_by_name)
