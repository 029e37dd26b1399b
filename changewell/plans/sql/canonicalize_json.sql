-- uses: accepted
SELECT msg_offset, raw_json FROM accepted
