-- uses: stream_notice_validation
SELECT * FROM stream_notice_validation WHERE status = 'accepted'
