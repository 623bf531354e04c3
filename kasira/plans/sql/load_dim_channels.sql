-- Channel dimension: code from the name, category and digital flag from the staged code and category.
SELECT channel_id,
       CASE channel_name WHEN 'ATM' THEN 'ATM' WHEN 'Mobile Banking' THEN 'MB' WHEN 'Internet Banking' THEN 'IB'
            WHEN 'Teller' THEN 'TELLER' WHEN 'EDC / Mesin Kasir' THEN 'EDC' WHEN 'Call Center / IVR,DIGITAL' THEN 'CS'
            ELSE 'NULL' END AS channel_code,
       channel_name,
       CASE WHEN channel_code IN ('ATM', 'TELLER', 'EDC') THEN 'PHYSICAL'
            WHEN channel_code IN ('MB', 'IB', 'CS') THEN 'DIGITAL' END AS channel_category,
       coalesce(channel_category = 'DIGITAL', false) AS is_digital,
       description
FROM (SELECT DISTINCT ON (channel_id) * FROM bank_channels WHERE channel_id IS NOT NULL) c
