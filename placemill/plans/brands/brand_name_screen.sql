SELECT
    row_id,
    replace(orignalname, '№', 'No')
        .regexp_replace('[®°™★☆\x{2B50}\x{2728}]', '', 'g')
        .regexp_replace('[\x{2693}\x{2600}]\x{FE0F}', '', 'g')
        .regexp_replace('[ºª\x{1F300}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F900}-\x{1F9FF}]', '', 'g')
        .regexp_replace('[' || {white_space} || ']{2,}', ' ', 'g')
        .trim({white_space}) AS clean_name,
    coalesce(regexp_matches(clean_name, '[\p{So}\p{Lo}]'), false) AS needs_translation
FROM brands
