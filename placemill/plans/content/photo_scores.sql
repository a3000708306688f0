-- The scores of the photo answers that become content.
-- uses: first_accepted_answers
SELECT code, pieces[pos] AS criterion, category, criteria,
    trim(pieces[pos + 1], {white_space})::DOUBLE AS score
FROM photo_answers
JOIN first_accepted_answers USING (response_id), unnest(range(1, len(pieces), 2)) names(pos)
WHERE code IN (SELECT code FROM brands)
    AND regexp_full_match(trim(pieces[pos + 1], {white_space}), '[+-]?(\d+\.?\d*|\.\d+)')
QUALIFY pos = max(pos) OVER (PARTITION BY code, criterion)
