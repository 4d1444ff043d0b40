-- Groups of documents whose texts are equal after lower-casing A-Z; the newest stays.
with folded as (
  select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as folded
  from documents)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(folded) as text_sha256
from folded
window same as (partition by folded)
