-- uses: accepted
SELECT msg_offset, bot FROM accepted
