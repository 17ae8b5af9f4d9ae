-- uses: shelter_entries
SELECT tanggal,
       CAST(row_number() OVER (PARTITION BY tanggal ORDER BY entries DESC, shelter_name)
           AS INTEGER) AS position,
       shelter_name, entries, entries / sum(entries) OVER (PARTITION BY tanggal) AS share
FROM (SELECT tanggal, shelter_name, count(*) AS entries FROM shelter_entries GROUP BY ALL)
QUALIFY position <= 10
