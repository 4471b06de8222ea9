-- uses: csv_cells, csv_quarantine
-- Each line that is not in quarantine, as a map from column name to text.
SELECT line_id, file_name, map_from_entries(list((column_name, cell))) AS cells
FROM csv_cells ANTI JOIN csv_quarantine USING (line_id)
GROUP BY line_id, file_name
