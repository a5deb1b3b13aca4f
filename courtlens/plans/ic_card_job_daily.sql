WITH kept AS (SELECT * FROM cards WHERE accepted AND updatetime BETWEEN '2020-03-01' AND '2020-03-02')
SELECT 'ic_card_user_result' AS result_table, cardtype, ownertypetext, NULL::VARCHAR AS cardstatustext, courtid,
    count(DISTINCT rowkey) AS countnum
FROM kept GROUP BY cardtype, ownertypetext, courtid
UNION ALL
SELECT 'ic_card_status_result', cardtype, NULL, cardstatustext, courtid, count(DISTINCT rowkey)
FROM kept GROUP BY cardtype, cardstatustext, courtid
