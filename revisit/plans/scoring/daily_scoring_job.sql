-- uses: score_backfill
SELECT * FROM score_backfill WHERE ds = '2024-03-02'
