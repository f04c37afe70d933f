-- uses: segments_then_and_now
SELECT * EXCLUDE (period) FROM segments_then_and_now WHERE period = 'now'
