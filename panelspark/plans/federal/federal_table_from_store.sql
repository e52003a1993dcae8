-- uses: federal_table
SELECT * FROM federal_table
