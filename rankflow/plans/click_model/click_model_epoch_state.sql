-- The FTRL state after ten full-batch epochs. The empty token is the bias.
WITH RECURSIVE counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
),
tokens AS (
    SELECT ad_id,
           unnest(['ad_id_' || ad_id, 'campaign_id_' || campaign_id, 'advertiser_id_' || advertiser_id, '']) AS token
    FROM counts LEFT JOIN promoted_content USING (ad_id)
),
slots AS (
    SELECT ad_id, if(token = '', 0, (('0x' || left(md5(token), 8))::BIGINT % 1048576)::INT) AS slot
    FROM tokens
    WHERE token IS NOT NULL
),
states(epoch, slot, z, n) AS (
    SELECT DISTINCT 0, slot, 0::DOUBLE, 0::DOUBLE FROM slots
    UNION ALL (
        WITH weights AS (
            SELECT *, if(abs(z) <= 0.001, 0, (sign(z) * 0.001 - z) / ((0.01 + sqrt(n)) / 0.2 + 0.001)) AS w
            FROM states
            WHERE epoch < 10
        ),
        predictions AS (
            SELECT ad_id, 1 / (1 + exp(-least(greatest(coalesce(sum(w), 0), -35), 35))) AS p
            FROM slots JOIN weights USING (slot)
            GROUP BY ad_id
        ),
        gradients AS (
            SELECT slot, sum(shows * p - clicks) AS g
            FROM slots JOIN predictions USING (ad_id) JOIN counts USING (ad_id)
            GROUP BY slot
        )
        SELECT epoch + 1, slot, z + g - w * (sqrt(n + g * g) - sqrt(n)) / 0.2, n + g * g
        FROM weights JOIN gradients USING (slot)
    )
)
SELECT slot, z, n, if(abs(z) <= 0.001, 0, (sign(z) * 0.001 - z) / ((0.01 + sqrt(n)) / 0.2 + 0.001)) AS w
FROM states
WHERE epoch = 10
