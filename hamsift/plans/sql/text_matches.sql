-- The letters in the class are those to which Unicode gives a numeric value.
WITH cut AS (
    SELECT text, regexp_extract_all(regexp_replace(
        text, '[\pN㐅㒃㠪㭍一七万三两九二五亖京亿什仟仨伍佰俩倆億兆兩八六十千卄卅卌叁参參叄四壱壹幺廾廿弌弍弎弐拐拾捌柒洞漆玖百皕秭肆萬貮貳贰鈎钩阡陆陌陸零參拾兩零六陸什𠀁𠁤𠃢𠄡𠤪𠦃𠦌𠦜𠫪𠫽𠬙𢎐𢦘𣬛𦉭廾]', '0', 'g'
    ), '[\pL\pN_$£€]+') AS pieces
    FROM all_texts
)
SELECT text,
    len(list_filter(pieces, lambda p: regexp_full_match(p, '[$£€]0*|0+[$£€]')))::INT
        AS currency_count,
    len(list_filter(pieces, lambda p: regexp_full_match(p, '000+')))::INT AS number_count
FROM cut
